"""Feature drift of each season against a baseline of all earlier seasons."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopframe.operators.ordering import with_running_totals

SEASON_FEATURE_KEY = ("season", "feature")

# Expressions summed per distinct feature value, for a season (own) and its baseline (past).
COUNT_EXPRESSIONS = {
    "own": "IF(NOT is_past AND value IS NOT NULL, n, 0)",
    "past": "IF(is_past AND value IS NOT NULL, n, 0)",
    "past_sum": "IF(is_past AND value IS NOT NULL, n * value, 0)",
    "own_nulls": "IF(NOT is_past AND value IS NULL, n, 0)",
    "past_nulls": "IF(is_past AND value IS NULL, n, 0)",
}

DRIFT_METRICS = {
    "n_rows": "sum(own + own_nulls)",
    "past_rows": "sum(past + past_nulls)",
    "null_share": "sum(own_nulls) / sum(own + own_nulls)",
    "past_null_share": "sum(past_nulls) / sum(past + past_nulls)",
    "mean_shift": """IF(count_if(past > 0) > 1, try_divide(
        sum(own * centred), sum(own) * sqrt(sum(past * centred * centred) / sum(past))), NULL)""",
    "distribution_gap": """max(abs(
        try_divide(own_before + own, own_total) - try_divide(past_before + past, past_total)))""",
}


def compute_feature_drift(
    feature_values: DataFrame, seasons: Sequence[int]
) -> DataFrame:
    """Compute feature drift for each season after the first against the pooled earlier seasons.

    ``mean_shift`` is measured in baseline standard deviations. ``distribution_gap`` is the maximum
    difference between the two cumulative distributions (the Kolmogorov-Smirnov statistic). Values
    are pre-aggregated before being replicated to later seasons, and running totals are
    range-partitioned, so no task holds all values of a feature.

    Args:
        feature_values: Long-format rows with ``season``, ``feature`` and ``value``.
        seasons: The seasons in ``feature_values``, in ascending order.
    """
    target_season = F.explode(F.lit(list(seasons[1:])).cast("array<int>"))
    value_counts = (
        feature_values.groupBy(F.col("season").alias("seen_in"), "feature", "value")
        .agg(F.count("*").alias("n"))
        .withColumn("season", target_season)
        .filter("season >= seen_in")
        .withColumn("is_past", F.expr("season > seen_in"))
        .groupBy(*SEASON_FEATURE_KEY, "value")
        .agg(
            *[
                F.expr(f"sum({expr}) AS {name}")
                for name, expr in COUNT_EXPRESSIONS.items()
            ]
        )
    )
    return (
        with_running_totals(
            value_counts, SEASON_FEATURE_KEY, ["value"], ["own", "past", "past_sum"]
        )
        .withColumn("centred", F.expr("value - try_divide(past_sum_total, past_total)"))
        .groupBy(*SEASON_FEATURE_KEY)
        .agg(*[F.expr(f"{expr} AS {name}") for name, expr in DRIFT_METRICS.items()])
    )
