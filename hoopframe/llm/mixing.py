"""Mix sources to target weights by systematic sampling, in pure Spark SQL.

All documents in a source have the same expected number of copies. A running total of these values
starts from a random offset per source, and a document is sampled once for each integer the total
crosses at that document. Documents are ordered by size, so the sample is stratified: the sampled
word count differs from the source's target by at most about its longest document. Running totals
are computed over ranges of a source, never over a whole source in a single task.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopframe.operators.joins import lookup_join
from hoopframe.operators.ordering import with_running_totals
from hoopframe.sources.scratch import materialize, stores_result

# Adds a ``weight`` column to a table that has one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DOCUMENT_KEY = ("doc_id", "source", "checksum")
# Fixed-point scale for expected copy counts, so that their sums are exact in any order.
PARTS = 1 << 24


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> WeightFunction:
    """Return a function that weights sources by name, using ``default_weight`` for unlisted ones."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), weight)
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(*cases, F.lit(default_weight))
    )


def cyclic_weights(cycle: Sequence[float]) -> WeightFunction:
    """Return a function that weights sources round-robin in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        rank_input = sources.withColumns({"is_null": F.isnull("source"), "n": F.lit(1)})
        ranked = with_running_totals(rank_input, [], ["is_null", "source"], ["n"])
        cycle_idx = (F.col("n_before") % len(cycle)).cast("int")
        return ranked.select(
            *sources.columns, F.get(F.lit(list(cycle)), cycle_idx).alias("weight")
        )

    return assign_weights


@stores_result
def plan_mix(
    docs: DataFrame,
    weights: WeightFunction,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of ``copies`` of each document to include in the mix.

    The other output columns are ``doc_id``, ``source``, the text's ``checksum`` and ``size`` in
    words, and the ``source_size`` and ``target`` of its source.

    Null is a regular value for ``source`` and ``doc_id``. A null or blank ``text`` has size 0 and
    is never sampled; long texts are counted in full. Rows are deduplicated by id, source and text.
    Ties in size are broken by a seeded hash, so the result is deterministic regardless of
    partitioning. Other input columns are ignored, and empty input returns an empty result.

    Args:
        share: The size of the mix, as a multiple of the total size of all documents.
        max_repeats: The maximum number of copies of a document. Any shortfall this causes in a
            source is redistributed among the other sources by weight.
    """
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    doc_sizes = materialize(
        docs.select(*_document_key(), word_count.alias("size")).distinct()
    )
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = _with_targets(materialize(weights(sources)), share, max_repeats)
    sampling_rate = F.least(F.col("target") / F.col("source_size"), F.lit(max_repeats))
    expected_copies = lookup_join(doc_sizes, targets, ["source"]).withColumns(
        {
            "expected": F.when(F.col("size") > 0, F.round(sampling_rate * PARTS))
            .otherwise(0)
            .cast("long"),
            "stratum": F.struct("source"),
            "draw": F.xxhash64(F.lit(seed), *DOCUMENT_KEY),
        }
    )
    running_totals = with_running_totals(
        expected_copies, ["stratum"], ["size", "draw", "doc_id"], ["expected"]
    )
    start_offset = F.col("expected_before") + F.pmod(
        F.xxhash64(F.lit(seed), "source"), PARTS
    )
    copies = F.floor((start_offset % PARTS + F.col("expected")) / PARTS)
    return running_totals.select(
        *DOCUMENT_KEY, "size", "source_size", "target", copies.alias("copies")
    )


def mix_sources(
    docs: DataFrame,
    weights: WeightFunction,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Replicate each document as specified by ``plan_mix``, preserving its id and all columns."""
    plan = plan_mix(docs, weights, share, max_repeats, seed).filter("copies > 0")
    keyed_docs = docs.select(
        F.struct(*_document_key()).alias("key"), F.struct("*").alias("doc")
    )
    return (
        keyed_docs.join(
            plan.select(F.struct(*DOCUMENT_KEY).alias("key"), "copies"), "key"
        )
        .dropDuplicates(["key"])
        .select("doc", F.explode(F.sequence(F.lit(1), "copies")))
        .select("doc.*")
    )


def _document_key() -> list[Column]:
    return [F.col("doc_id"), F.col("source"), F.xxhash64("text").alias("checksum")]


def _with_targets(sources: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """Compute source targets by water-filling: raise the words per unit weight until the mix is full.

    Each iteration collects three aggregates and caps at least one more source at its limit.
    """
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    max_words = F.col("source_size") * max_repeats
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight > max_words
        remaining_budget = share * F.sum("source_size") - F.sum(
            F.when(is_capped, max_words).otherwise(0)
        )
        uncapped_weight = F.sum(F.when(~is_capped, weight))
        totals = sources.agg(F.count_if(is_capped), remaining_budget, uncapped_weight)
        n_capped, remaining_words, remaining_weight = totals.first()
        if n_capped <= prev_n_capped or not remaining_weight:
            target = F.least(weight * words_per_weight, max_words.cast("double"))
            return sources.select("source", "source_size", target.alias("target"))
        words_per_weight = remaining_words / remaining_weight
        prev_n_capped = n_capped
