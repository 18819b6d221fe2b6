"""Prefilter selective lookup joins to avoid shuffling wide rows that cannot match.

The lookup table's join keys are hashed into a fixed-size bitmap, which is broadcast. A row whose
bit is unset cannot match and skips the shuffle. A fuller bitmap sends more false positives to the
regular join, so its size affects performance but never the result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopframe.operators.joins import lookup_join

# Maximum number of bitmap rows (two longs each), regardless of the lookup table's size.
BITMAP_WORDS = 1 << 20


def split_by_bitmap_filter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``lookup_df`` and rows that definitely do not."""
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = F.expr(f"pmod(shiftright({key_hash}, 6), {BITMAP_WORDS})")
    bit_mask = F.expr(f"shiftleft(1L, int({key_hash} & 63))")
    bitmap_df = lookup_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    joined_df = df.join(F.broadcast(bitmap_df), word_index == F.col("_word"), "left")
    is_set = F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    return joined_df.filter(is_set).drop("_word", "_bits"), joined_df.filter(
        ~is_set
    ).drop("_word", "_bits")


def prefiltered_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run ``lookup_join`` with a bitmap prefilter.

    ``lookup_df`` is read several times, so it should be persisted or materialized.
    """
    candidates_df, unmatched_df = split_by_bitmap_filter(df, lookup_df, keys)
    joined_df = lookup_join(candidates_df, lookup_df, keys, how)
    if how in ("left", "left_anti"):
        return joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    return joined_df
