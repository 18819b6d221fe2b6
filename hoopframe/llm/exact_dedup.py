"""Exact text deduplication by progressive refinement, in pure Spark SQL.

Texts are grouped by length, and groups with more than one row are regrouped by a prefix hash.
Only texts that collide on both are hashed in full. These candidates are filtered at scan time,
so the other texts are never fully hashed or shuffled. Groups are only counted and looked up, so
there is no limit on group size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopframe.llm.sieve import split_by_bitmap_filter
from hoopframe.operators.joins import lookup_join
from hoopframe.sources.scratch import materialize, stores_result

PREFIX_BYTES = 256
PREFIX_KEY = ("length", "prefix_hash")


def mark_exact_duplicates(
    docs: DataFrame, prefix_bytes: int = PREFIX_BYTES
) -> DataFrame:
    """Add or replace the ``keep_id``, ``group_size`` and ``kept`` columns.

    Among identical texts, the row with the largest ``doc_id`` is kept; null ids sort lowest. A null
    ``text`` is treated as empty, and long texts are compared in full. Duplicate rows all count
    towards ``group_size`` and get the same values. Other columns pass through unchanged, whatever
    their names, and empty input returns an empty result.
    """
    candidates, unique = _find_duplicate_groups(
        docs.drop("keep_id", "group_size", "kept"), prefix_bytes
    )
    return candidates.unionByName(unique, allowMissingColumns=True).selectExpr(
        "doc.*",
        "coalesce(keep_id, doc.doc_id) AS keep_id",
        "coalesce(group_size, 1) AS group_size",
        "coalesce(keep_id, doc.doc_id) <=> doc.doc_id AS kept",
    )


def drop_exact_duplicates(
    docs: DataFrame, prefix_bytes: int = PREFIX_BYTES
) -> DataFrame:
    """Return one row per distinct text, with all columns, even if the kept row is duplicated."""
    candidates, unique = _find_duplicate_groups(docs, prefix_bytes)
    deduplicated = candidates.filter(
        "keep_id IS NULL OR keep_id = doc.doc_id"
    ).dropDuplicates(["full_hash"])
    return deduplicated.select("doc.*").union(unique.select("doc.*"))


def _find_duplicate_groups(
    docs: DataFrame, prefix_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return candidates with their duplicate group, if any, and unique rows needing no full hash."""
    text_bytes = F.coalesce("doc.text", F.lit("")).cast("binary")
    probed = docs.select(F.struct("*").alias("doc")).withColumns(
        {
            "length": F.length(text_bytes),
            "prefix_hash": F.xxhash64(F.substring(text_bytes, 1, prefix_bytes)),
        }
    )
    candidates, unique = split_by_bitmap_filter(
        probed, _duplicate_prefix_keys(probed), PREFIX_KEY
    )
    hashed = candidates.withColumn("full_hash", F.unhex(F.sha2(text_bytes, 256)))
    duplicate_groups = (
        hashed.groupBy("full_hash")
        .agg(F.max("doc.doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .filter("group_size > 1")
    )
    return lookup_join(hashed, materialize(duplicate_groups), ["full_hash"]), unique


@stores_result
def _duplicate_prefix_keys(probed: DataFrame) -> DataFrame:
    """Return the ``(length, prefix_hash)`` keys that occur more than once."""
    prefix_keys = materialize(probed.select(*PREFIX_KEY))
    duplicate_lengths = prefix_keys.groupBy("length").count().filter("count > 1")
    candidate_keys = lookup_join(
        prefix_keys, duplicate_lengths, ["length"], "left_semi"
    )
    return candidate_keys.groupBy(*PREFIX_KEY).count().filter("count > 1").drop("count")
