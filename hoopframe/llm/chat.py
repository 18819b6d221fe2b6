"""Convert reply trees into formatted conversations with loss masks.

Each turn uses the template ``<s>[INST]role[/INST]text</s>``. Within roles and texts, ``&`` and the
first character of each marker are escaped as character references, so message content cannot open
or close a turn and the original text can always be recovered.
"""

import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopframe.llm import tasks
from hoopframe.operators.joins import lookup_join
from hoopframe.operators.ordering import top_n_per_group, with_running_totals
from hoopframe.sources.scratch import LoopState, materialize

BEFORE_ROLE = "<s>[INST]"
AFTER_ROLE = "[/INST]"
AFTER_TEXT = "</s>"
# Escaping applies these in order; unescaping applies them in reverse.
ESCAPES = {
    "&": "&amp;",
    "<s>": "&lt;s>",
    "</s>": "&lt;/s>",
    "[INST]": "&#91;INST]",
    "[/INST]": "&#91;/INST]",
}
TURN_PATTERN = re.compile(
    "(.*?)".join(map(re.escape, [BEFORE_ROLE, AFTER_ROLE, AFTER_TEXT])), re.DOTALL
)

MESSAGE = ("conv_id", "message_id")
BRANCH = ("conv_id", "leaf_id")
PARSE_BATCH_BYTES = 4 << 20
PARSED_FIELDS = [
    ("turns", pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))),
    ("loss_text", pa.string()),
]
DIGEST_FIELDS = [
    ("n_turns", pa.int64()),
    ("turns_sha256", pa.string()),
    ("loss_chars", pa.int64()),
    ("loss_sha256", pa.string()),
    ("formatted_chars", pa.int64()),
]


def format_reply_trees(
    messages: DataFrame,
    n_branches: int = 1,
    loss_role: str = "assistant",
    part_chars: int = 1 << 22,
) -> DataFrame:
    """Select the top-scoring root-to-leaf paths per conversation and format each as text.

    The output columns are ``conv_id``, ``leaf_id``, ``branch_rank`` (one-based), ``branch_score``
    (the path's mean score), ``part``, ``formatted`` and ``loss_spans``. Each span holds the
    ``start`` and exclusive ``end``, in code points, of a ``loss_role`` text within ``formatted``.

    Null roles and texts are treated as empty, and long ones are never truncated. Null scores are
    ignored, unscored branches rank last, and ties are broken by the smallest leaf id. A message
    with a null or missing parent is a root. Rows with the same id are deduplicated, keeping the
    first when sorted in column order. Messages with a null id, in a cycle or descended from one are
    excluded. Rows with a null ``conv_id`` form a single conversation. Other columns are ignored,
    and empty input produces an empty result.

    Args:
        messages: ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``.
        part_chars: Target characters per row. Longer conversations are split at turn boundaries
            and continue in rows with ``part`` > 0, so no task has to hold the whole text.
    """
    content_cols = ["parent_id", "role", "text", "score"]
    valid_messages = messages.select(*MESSAGE, *content_cols).filter(
        "message_id IS NOT NULL"
    )
    nodes = materialize(
        _format_turns(
            top_n_per_group(valid_messages, MESSAGE, content_cols, 1, "copy"), loss_role
        )
    )
    path_nodes = materialize(
        lookup_join(root_to_leaf_paths(nodes), nodes.drop("turn"), MESSAGE)
    )
    branch_scores = path_nodes.groupBy(*BRANCH).agg(F.avg("score").alias("mean"))
    order_by = [F.desc_nulls_last("mean"), "leaf_id"]
    top_branches = top_n_per_group(
        branch_scores, ["conv_id"], order_by, n_branches, "branch_rank"
    ).selectExpr(*BRANCH, "branch_rank", "double(mean) AS branch_score")
    return _format_branches(
        lookup_join(path_nodes, top_branches, BRANCH, "inner"), nodes, part_chars
    )


def root_to_leaf_paths(nodes: DataFrame) -> DataFrame:
    """Return ``conv_id``, ``leaf_id``, ``message_id`` and ``height`` above the leaf per path node.

    Uses pointer jumping: the loop state holds the partial paths and a pointer from each message to
    its ancestor at the current stride. One self-join extends both, so a tree of depth d takes
    O(log d) iterations.

    Args:
        nodes: A materialized DataFrame with ``parent_id``, unique on ``(conv_id, message_id)``.
    """
    ids = nodes.select(*MESSAGE)
    parent_edges = nodes.selectExpr(
        "conv_id", "message_id AS origin", "parent_id AS message_id"
    )
    pointers = lookup_join(parent_edges, ids, MESSAGE, "left_semi")
    leaves = lookup_join(
        ids, parent_edges.select(*MESSAGE).distinct(), MESSAGE, "left_anti"
    )
    initial_paths = leaves.selectExpr(
        "conv_id", "message_id AS origin", "message_id", "0L AS height"
    )
    loop = LoopState(nodes.sparkSession)
    state = loop.advance(initial_paths.unionByName(pointers, allowMissingColumns=True))
    max_messages = ids.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    stride = 1
    while (
        stride < max_messages
        and not (pointers := state.filter("height IS NULL")).isEmpty()
    ):
        ancestors = pointers.selectExpr(
            "conv_id", "origin AS message_id", "message_id AS ancestor"
        )
        extended = lookup_join(state, ancestors, MESSAGE, "inner").selectExpr(
            "conv_id",
            "origin",
            "ancestor AS message_id",
            f"height + {stride} AS height",
        )
        state = loop.advance(state.filter("height IS NOT NULL").union(extended))
        stride *= 2
    # A pointer that remains once the stride reaches the conversation size indicates a cycle.
    cyclic_nodes = state.filter("height IS NULL").select("conv_id", "origin")
    paths = lookup_join(
        state.filter("height IS NOT NULL"),
        cyclic_nodes,
        ["conv_id", "origin"],
        "left_anti",
    )
    return paths.withColumnRenamed("origin", "leaf_id")


def as_reply_chains(turns: DataFrame) -> DataFrame:
    """Convert each conversation to a linear reply chain ordered by ``turn``.

    Duplicate rows are preserved. Null turns sort last, and ties are broken by role and text.
    """
    keyed_turns = turns.selectExpr(
        "struct(conv_id) AS conv",
        "turn IS NULL AS is_last",
        "turn",
        "role",
        "text",
        "1 AS n",
    )
    tie_breakers = [F.asc_nulls_last("role"), F.asc_nulls_last("text")]
    return with_running_totals(
        keyed_turns, ["conv"], ["is_last", "turn"], ["n"], tie_breakers
    ).selectExpr(
        "conv.conv_id",
        "n_before AS message_id",
        "nullif(n_before - 1, -1) AS parent_id",
        "role",
        "text",
        "double(NULL) AS score",
    )


def parse_conversations(formatted: DataFrame) -> DataFrame:
    """Parse formatted text into unescaped ``turns`` and ``loss_text`` (loss span text) columns."""
    df = formatted.drop("turns", "loss_text")
    return tasks.map_to_columns(
        df, _parse_batches, pa.schema([*tasks.arrow_schema(df), *PARSED_FIELDS])
    )


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Compute counts and checksums per formatted branch, for validation against the source.

    ``turns_sha256`` hashes the role and text of every turn, each followed by a newline, and
    ``loss_sha256`` hashes all text in the loss spans. Long branches are parsed one part at a time.
    """
    parts = formatted.select(*BRANCH, "formatted", "loss_spans", "part")
    sorted_parts = parts.repartition(*BRANCH).sortWithinPartitions(*BRANCH, "part")
    schema = pa.schema([*tasks.arrow_schema(parts.select(*BRANCH)), *DIGEST_FIELDS])
    return tasks.map_to_rows(sorted_parts, _digest_branches, schema)


def _format_turns(messages: DataFrame, loss_role: str) -> DataFrame:
    """Format each message as a ``turn`` and add its total length and loss span length."""
    segments = [
        F.lit(BEFORE_ROLE),
        _escape("role"),
        F.lit(AFTER_ROLE),
        "text",
        F.lit(AFTER_TEXT),
    ]
    turns = messages.withColumn("text", _escape("text")).withColumn(
        "turn", F.concat(*segments)
    )
    return turns.select(
        *MESSAGE,
        "parent_id",
        # Decimal sums are exact, so equally scored branches tie regardless of summation order.
        F.col("score").try_cast("decimal(24, 9)").alias("score"),
        "turn",
        F.length("turn").alias("chars"),
        F.when(F.col("role") == loss_role, F.length("text")).alias("loss_chars"),
    )


def _format_branches(
    path_nodes: DataFrame, nodes: DataFrame, part_chars: int
) -> DataFrame:
    """Format the selected paths, computing turn offsets from lengths before joining the text."""
    branch = F.struct(*BRANCH, "branch_rank", "branch_score").alias("branch")
    turn_lengths = path_nodes.select(
        branch, *MESSAGE, (-F.col("height")).alias("depth"), "chars", "loss_chars"
    )
    turn_offsets = with_running_totals(turn_lengths, ["branch"], ["depth"], ["chars"])
    text_end = f"t.chars_before - turns[0].chars_before + t.chars - {len(AFTER_TEXT)}"
    span = f"struct({text_end} - t.loss_chars AS start, {text_end} AS end)"
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("chars_before", "chars", "loss_chars", "turn"))
    )
    return (
        lookup_join(turn_offsets, nodes.select(*MESSAGE, "turn"), MESSAGE)
        .groupBy("branch", F.expr(f"chars_before div {part_chars} AS part"))
        .agg(sorted_turns.alias("turns"))
        .selectExpr(
            "branch.*",
            "part",
            "array_join(turns.turn, '') AS formatted",
            f"transform(filter(turns, t -> t.loss_chars IS NOT NULL), t -> {span}) AS loss_spans",
        )
    )


def _escape(column: str) -> Column:
    text = F.coalesce(column, F.lit(""))
    for raw, escaped in ESCAPES.items():
        text = F.replace(text, F.lit(raw), F.lit(escaped))
    return text


def _unescape(text: str) -> str:
    for raw, escaped in reversed(ESCAPES.items()):
        text = text.replace(escaped, raw)
    return text


def _parse_formatted_text(
    formatted: str, loss_spans: list[dict]
) -> tuple[list[tuple[str, str]], str]:
    turns = [
        (_unescape(role), _unescape(text))
        for role, text in TURN_PATTERN.findall(formatted)
    ]
    return turns, "".join(
        _unescape(formatted[span["start"] : span["end"]]) for span in loss_spans
    )


def _parse_batches(batches: tasks.Batches) -> Iterator[list]:
    for batch in tasks.slice_batches(batches, "formatted", PARSE_BATCH_BYTES):
        parsed = map(
            _parse_formatted_text,
            batch["formatted"].to_pylist(),
            batch["loss_spans"].to_pylist(),
        )
        yield [*batch.columns, *zip(*parsed, strict=True)]


def _digest_branches(batches: tasks.Batches) -> Iterator[tuple]:
    rows = tasks.records(tasks.slice_batches(batches, "formatted", PARSE_BATCH_BYTES))
    for branch_key, parts in groupby(rows, lambda row: row[: len(BRANCH)]):
        turns_hash, loss_hash = sha256(), sha256()
        n_turns = loss_chars = n_chars = 0
        for *_, formatted, loss_spans, _part in parts:
            turns, loss_text = _parse_formatted_text(formatted, loss_spans)
            turns_hash.update(
                "".join(f"{role}\n{text}\n" for role, text in turns).encode()
            )
            loss_hash.update(loss_text.encode())
            n_turns += len(turns)
            loss_chars += len(loss_text)
            n_chars += len(formatted)
        yield *branch_key, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), n_chars
