"""Top-N, running totals and cumulative counts over groups too large for a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopframe.operators.joins import lookup_join
from hoopframe.sources.scratch import materialize


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``rank_col``.

    For ``n`` up to 1000, Spark applies the limit within each task before the shuffle, so a skewed
    group shuffles at most ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    sum_cols: Sequence[str],
    tie_breaks: Sequence[Column | str] = (),
) -> DataFrame:
    """Add ``<col>_before`` (exclusive running sum) and ``<col>_total`` per group for ``sum_cols``.

    A window over the whole group would run in a single task. Instead, the rows are split into range
    partitions of similar size; each is summed independently and offset by the preceding ones.
    ``order_by`` must be unique or nearly unique within a group. ``tie_breaks`` resolve any
    remaining ties and do not affect partition boundaries, so they may be wide.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*group_cols)
    offsets = (
        partitioned.groupBy(*group_cols, "_range")
        .agg(*[F.sum(name).alias(name) for name in sum_cols])
        .withColumns(
            _exclusive_running_sums(sum_cols, "_offset", group_cols, ["_range"])
        )
        .withColumns(
            {f"{name}_total": F.sum(name).over(group_window) for name in sum_cols}
        )
        .drop(*sum_cols)
    )
    local_sums = _exclusive_running_sums(
        sum_cols, "_before", [*group_cols, "_range"], [*order_by, *tie_breaks]
    )
    return (
        partitioned.withColumns(local_sums)
        .join(offsets, [*group_cols, "_range"])
        .withColumns(
            {
                f"{c}_before": F.col(f"{c}_before") + F.col(f"{c}_offset")
                for c in sum_cols
            }
        )
        .drop("_range", *[f"{name}_offset" for name in sum_cols])
    )


def cumulative_value_counts(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row of cumulative counts per distinct value in each group.

    ``n`` counts rows with the value, ``n_before`` counts rows with a smaller value and ``n_total``
    is the group size. Ranks, proportions and exact quantiles can be derived from these.
    """
    value_counts = df.groupBy(*group_cols, value_col).agg(F.count("*").alias("n"))
    return with_running_totals(value_counts, group_cols, [value_col], ["n"])


def with_cumulative_counts(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``n``, ``n_before`` and ``n_total`` from ``cumulative_value_counts`` to every row.

    The input is materialized first because a recomputed floating-point mean may differ in its last
    bit and then fail to match as a join key.
    """
    materialized = materialize(df)
    return lookup_join(
        materialized,
        cumulative_value_counts(materialized, group_cols, value_col),
        [*group_cols, value_col],
    )


def _exclusive_running_sums(
    sum_cols: Sequence[str],
    suffix: str,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
) -> Mapping[str, Column]:
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return {name + suffix: F.sum(name).over(window) - F.col(name) for name in sum_cols}
