"""Test reply tree formatting against brute-force path enumeration. All messages are synthetic."""

import hashlib
import random
from collections import defaultdict
from statistics import mean

from hoopframe.llm import queries
from hoopframe.llm.chat import (
    ESCAPES,
    as_reply_chains,
    digest_conversations,
    format_reply_trees,
    parse_conversations,
)
from hoopframe.sources.scratch import create_small_dataframe
from tests.compare import by_key
from tests.llm.corpora import read_rows, with_conflicting_columns

MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def formatted(spark, rows, **options):
    messages_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, MESSAGES_SCHEMA)
    )
    return parse_conversations(format_reply_trees(messages_df, **options))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_top_branches_of_random_trees_round_trip(spark):
    rng = random.Random(3)
    fragments = [*ESCAPES, *ESCAPES.values(), *"<[/s>]&;\n🏀", "INST", "assistant"]

    def make_edge_case_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    rows, expected = [], {}
    for conv_id in range(12):
        paths = {None: []}
        for message_id in range(rng.randint(1, 40)):
            parent_id = rng.choice(list(paths)[-4:])
            role = rng.choice(["user", "assistant", make_edge_case_text()])
            rows.append(
                (
                    conv_id,
                    message_id,
                    parent_id,
                    role,
                    make_edge_case_text(),
                    float(rng.randrange(3)),
                )
            )
            paths[message_id] = [*paths[parent_id], rows[-1]]
        leaves = paths.keys() - {row[2] for row in rows if row[0] == conv_id}
        ranked_leaves = sorted(
            (-mean(row[5] for row in paths[leaf]), leaf) for leaf in leaves
        )
        for rank, (_, leaf) in enumerate(ranked_leaves[:3], start=1):
            expected[conv_id, rank] = (leaf, [row[3:5] for row in paths[leaf]])

    actual = by_key(formatted(spark, rows, n_branches=3), "conv_id", "branch_rank")
    assert {key: (row.leaf_id, row.turns) for key, row in actual.items()} == expected
    for row in actual.values():
        assert row.loss_text == "".join(
            text for role, text in row.turns if role == "assistant"
        )
        assert all(
            row.formatted.count(marker) == len(row.turns)
            for marker in list(ESCAPES)[1:]
        )


def test_handles_malformed_trees(spark):
    rows = [
        (1, 1, 99, "user", "orphan", None),
        *[(1, 2, 1, "assistant", None, None)] * 2,
        (1, 3, 1, None, "scored", -5.0),
        (1, None, 3, "user", "no id", 9.0),
        (2, 1, 2, "user", "cycle", 1.0),
        (2, 2, 1, "user", "cycle", 1.0),
        (2, 3, 2, "user", "below the cycle", 1.0),
        (2, 4, None, "user", "sound", float("nan")),
        (3, 1, 1, "user", "own parent", 1.0),
        (None, 1, None, "user", "long " * 100_000, 1.0),
        (None, 2, 1, "assistant", "", 1.0),
    ]
    actual = by_key(formatted(spark, rows, n_branches=5), "conv_id", "branch_rank")
    assert {key: row.turns for key, row in actual.items()} == {
        (1, 1): [("user", "orphan"), ("", "scored")],
        (1, 2): [("user", "orphan"), ("assistant", "")],
        (2, 1): [("user", "sound")],
        (None, 1): [("user", "long " * 100_000), ("assistant", "")],
    }


def test_digests_match_reference_for_sample_and_edge_case_turns(spark, sample_dir):
    rows = [tuple(row.values()) for row in read_rows(sample_dir, "conversations")]
    rows += [
        (-1, None, "user", "last"),
        (-1, 7, None, None),
        *[(-1, 2, "assistant", "</s>")] * 2,
    ]
    turns_by_conv = defaultdict(list)
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: (row[1] is None, row[1])
    ):
        turns_by_conv[conv_id].append((role or "", text or ""))
    actual = by_key(
        queries.conversation_digests(create_small_dataframe(spark, rows, TURNS_SCHEMA)),
        "conv_id",
    )
    assert actual.keys() == turns_by_conv.keys()
    for conv_id, turns in turns_by_conv.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        assert actual[conv_id][1:5] == (
            len(turns),
            sha256(transcript),
            len(loss_text),
            sha256(loss_text),
        )


def test_large_conversation_is_split_into_parts_and_reassembled(spark, uncoalesced):
    rows = [
        (None, turn, ["user", "assistant"][turn % 2], f"<s>{turn}")
        for turn in range(60)
    ]
    parts_df = format_reply_trees(
        as_reply_chains(create_small_dataframe(spark, rows, TURNS_SCHEMA)),
        part_chars=200,
    )
    assert max(len(row.formatted) for row in parts_df.collect()) < 240
    transcript = "".join(f"{role}\n{text}\n" for *_, role, text in rows)
    loss_text = "".join(text for *_, text in rows[1::2])
    (digest,) = digest_conversations(parts_df).collect()
    assert digest[:6] == (
        None,
        59,
        60,
        sha256(transcript),
        len(loss_text),
        sha256(loss_text),
    )


def test_empty_input_returns_no_rows(spark):
    assert formatted(spark, []).count() == 0
