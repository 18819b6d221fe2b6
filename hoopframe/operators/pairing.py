"""Blocked pairwise joins that split arbitrarily large groups into tiles of bounded size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopframe.operators.joins import lookup_join
from hoopframe.session import get_shuffle_partitions
from hoopframe.sources.scratch import materialize

BLOCK_SIZE = 1024
BLOCK_COLUMNS = ("_left_block", "_right_block")


def replicate_to_tiles(
    left: DataFrame,
    right: DataFrame,
    group_cols: Sequence[str],
    id_cols: Sequence[str],
    block_size: int = BLOCK_SIZE,
) -> tuple[DataFrame, DataFrame]:
    """Replicate both sides so that each left-right row pair in a group shares exactly one tile.

    Each side of a group is hashed into blocks. A tile pairs one left block with one right block and
    is keyed by ``group_cols`` and ``BLOCK_COLUMNS``. Groups that fit in one block are not replicated.

    Args:
        id_cols: Columns present on both sides that uniquely identify a row within a group.
    """
    block_counts = (
        left.selectExpr(*group_cols, "true AS is_left")
        .union(right.selectExpr(*group_cols, "false"))
        .groupBy(*group_cols)
        .agg(
            F.expr(f"ceil(count_if(is_left) / {block_size}) AS _left_blocks"),
            F.expr(f"ceil(count_if(NOT is_left) / {block_size}) AS _right_blocks"),
        )
        .filter("_left_blocks > 0 AND _right_blocks > 0")
    )
    # Tiles are compute-heavy for their size, so the partition count must not be based on data size.
    n_partitions = get_shuffle_partitions(left.sparkSession)

    def replicate_side(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return (
            lookup_join(df, block_counts, group_cols, "inner")
            .withColumn(
                f"_{side}_block", F.pmod(F.xxhash64(*id_cols), f"_{side}_blocks")
            )
            .withColumn(
                f"_{other_side}_block",
                F.expr(f"explode(sequence(0, _{other_side}_blocks - 1))"),
            )
            .select(*df.columns, *BLOCK_COLUMNS)
            .repartition(n_partitions, *group_cols, *BLOCK_COLUMNS)
        )

    return replicate_side(left, "left", "right"), replicate_side(right, "right", "left")


def pairs_within_groups(
    df: DataFrame, group_cols: Sequence[str], id_col: str, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return each unordered pair of rows in a group once, with columns as ``*_a`` and ``*_b``.

    Use only for inherently pairwise results, such as the possible matchups in a bracket.

    Args:
        id_col: A column that is unique within a group; the row with the smaller value is ``a``.
    """
    materialized = materialize(df)
    a, b = (
        side.withColumnsRenamed(
            {c: f"{c}_{suffix}" for c in df.columns if c not in group_cols}
        )
        for side, suffix in zip(
            replicate_to_tiles(
                materialized, materialized, group_cols, [id_col], block_size
            ),
            "ab",
        )
    )
    return (
        a.join(b, [*group_cols, *BLOCK_COLUMNS])
        .filter(f"{id_col}_a < {id_col}_b")
        .drop(*BLOCK_COLUMNS)
    )
