"""Scalable summary statistics for histograms, box plots and scatter plots.

The univariate summaries expect the grouping columns and a non-null ``value`` column, as produced
by ``unpivot_measures``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopframe.functions.numeric import bin_number, double_sql
from hoopframe.operators.joins import lookup_join
from hoopframe.operators.ordering import cumulative_value_counts
from hoopframe.sources.scratch import materialize

DEFAULT_BINS = 20
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Outlier fences lie this many interquartile ranges beyond Q1 and Q3, plus a small tolerance.
IQR_MULTIPLIER = 1.5
FENCE_TOLERANCE = 1e-9

# The relative rank error of an approximate quantile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2000


def unpivot_measures(
    df: DataFrame, group_cols: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Unpivot the given columns to ``measure`` and ``value``, dropping null values."""
    numeric_df = df.selectExpr(
        *group_cols, *[f"double({name}) AS {name}" for name in measures]
    )
    return numeric_df.unpivot(
        list(group_cols), list(measures), "measure", "value"
    ).dropna(subset="value")


def histogram(
    df: DataFrame, group_cols: Sequence[str], n_bins: Column | int = DEFAULT_BINS
) -> DataFrame:
    """Count values in equal-width bins between each group's min and max, including empty bins.

    A group with one distinct value has one bin. The values are read twice and never shuffled.

    Args:
        n_bins: The bin count, as an integer or an expression over the grouping columns.
    """
    ranges = materialize(
        _min_max_by_group(df, group_cols, ["value"]).withColumn(
            "n_bins", F.when(F.expr("value_high > value_low"), n_bins).otherwise(1)
        )
    )
    binned = lookup_join(df, ranges, group_cols, "inner").select(
        *group_cols,
        bin_number("value", "value_low", "value_high", "n_bins").alias("bin_no"),
    )
    counts = binned.groupBy(*group_cols, "bin_no").agg(F.count("*").alias("n"))
    return (
        ranges.withColumn("bin_no", F.expr("explode(sequence(0, n_bins - 1))"))
        .join(counts, [*group_cols, "bin_no"], "left")
        .selectExpr(
            *group_cols,
            "bin_no",
            "value_low + (value_high - value_low) * bin_no / n_bins AS bin_low",
            "value_low + (value_high - value_low) * (bin_no + 1) / n_bins AS bin_high",
            "coalesce(n, 0) AS n",
        )
    )


def density_grid(
    points: DataFrame, group_cols: Sequence[str], n_bins: int = DEFAULT_BINS
) -> DataFrame:
    """Compute a 2D histogram of ``x`` and ``y`` for each group, omitting empty cells."""
    valid_points = points.dropna(subset=["x", "y"])
    ranges = materialize(_min_max_by_group(valid_points, group_cols, ["x", "y"]))
    return (
        lookup_join(valid_points, ranges, group_cols, "inner")
        .groupBy(
            *group_cols,
            bin_number("x", "x_low", "x_high", n_bins).alias("x_bin"),
            bin_number("y", "y_low", "y_high", n_bins).alias("y_bin"),
        )
        .agg(F.count("*").alias("n"))
    )


def box_plot_stats(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts without moving a group to one task."""
    cumulative_counts = materialize(cumulative_value_counts(df, group_cols, "value"))
    quartiles = cumulative_counts.groupBy(*group_cols).agg(
        *[_quantile(probability).alias(name) for name, probability in QUARTILES.items()]
    )
    fence_offset = (F.col("q3") - F.col("q1")) * IQR_MULTIPLIER + FENCE_TOLERANCE
    is_inlier = F.col("value").between(
        F.col("q1") - fence_offset, F.col("q3") + fence_offset
    )
    return (
        lookup_join(cumulative_counts, quartiles, group_cols)
        .groupBy(*group_cols, *QUARTILES)
        .agg(
            F.sum("n").alias("n"),
            F.min(F.when(is_inlier, F.col("value"))).alias("whisker_low"),
            F.max(F.when(is_inlier, F.col("value"))).alias("whisker_high"),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("n"))).alias("n_outliers"),
        )
        .select(
            *group_cols, "n", *QUARTILES, "whisker_low", "whisker_high", "n_outliers"
        )
    )


def approximate_quantiles(
    df: DataFrame, group_cols: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return one estimate per group and percentile, using a single-pass mergeable sketch."""
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        df.groupBy(*group_cols)
        .agg(
            F.count("*").alias("n"),
            F.percentile_approx("value", probabilities, SKETCH_ACCURACY).alias(
                "estimate"
            ),
        )
        .withColumn("pct", F.lit(list(percentiles)))
        .select(*group_cols, "n", F.inline(F.arrays_zip("pct", "estimate")))
        .select(*group_cols, "pct", "n", "estimate")
    )


def _min_max_by_group(
    df: DataFrame, group_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    return df.groupBy(*group_cols).agg(
        *[F.min(name).alias(f"{name}_low") for name in value_cols],
        *[F.max(name).alias(f"{name}_high") for name in value_cols],
    )


def _quantile(probability: float) -> Column:
    """Build a linearly interpolated quantile aggregate over ``cumulative_value_counts`` output."""
    position = f"({double_sql(probability)} * (n_total - 1))"
    lower = f"max(value) FILTER (WHERE n_before <= floor{position})"
    upper = f"max(value) FILTER (WHERE n_before <= ceil{position})"
    return F.expr(f"{lower} + ({upper} - {lower}) * max({position} - floor{position})")
