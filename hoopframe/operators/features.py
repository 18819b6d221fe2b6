"""The feature table: one row per tournament team and season."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopframe.columns import (
    DIFFERENTIALS,
    EFFICIENCY_DIFFS,
    FEATURES,
    SHOOTING_RATES,
    TEAM_SEASON,
    WIN_RATES,
)
from hoopframe.functions.numeric import round_half_even
from hoopframe.sources.league import filter_by_seasons, get_distinct_seasons

# Features rounded to three decimals, and those that are already integers. The rest are rounded
# to whole numbers.
THREE_DECIMAL_COLUMNS = (*WIN_RATES, *SHOOTING_RATES, *EFFICIENCY_DIFFS)
UNROUNDED_COLUMNS = ("seed_number", "sel_rank")

# Means of fractions. Unlike means of counts, their floating-point error depends on summation order.
DENOISED_COLUMNS = (*SHOOTING_RATES, *DIFFERENTIALS)


def join_features(
    seeds: DataFrame,
    averages: DataFrame,
    adjusted: DataFrame,
    win_rates: DataFrame,
    snapshot: DataFrame,
) -> DataFrame:
    """Join the 59 unrounded features for every seeded team with at least one game.

    Every input has one row per team and season, so the joins share one partitioning and have no
    key skew.
    """
    join_keys = list(TEAM_SEASON)
    joined = averages.join(seeds, join_keys)
    for feature_df in (adjusted, win_rates, snapshot):
        joined = joined.join(feature_df, join_keys, "left")
    return joined.select(*join_keys, *FEATURES)


def round_features(features: DataFrame) -> DataFrame:
    """Round rates to three decimals and other means to whole numbers, using half-even rounding."""
    return features.withColumns(
        {
            name: round_half_even(
                name,
                3 if name in THREE_DECIMAL_COLUMNS else 0,
                denoise=name in DENOISED_COLUMNS,
            )
            for name in FEATURES
            if name not in UNROUNDED_COLUMNS
        }
    )


def split_latest_season(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into past seasons and the latest season. Both are empty if there is no past season."""
    seasons = get_distinct_seasons(features)
    past_seasons = seasons[:-1]
    return filter_by_seasons(features, past_seasons), filter_by_seasons(
        features, seasons[-1:] if past_seasons else []
    )


def to_long_form(wide_df: DataFrame, value_col: str) -> DataFrame:
    """Unpivot features to ``feature`` and ``value_col``, placed at the first feature's position."""
    columns = wide_df.columns
    feature_cols = [name for name in columns if name in FEATURES]
    start = columns.index(feature_cols[0])
    stack_args = ", ".join(f"'{name}', double({name})" for name in feature_cols)
    return wide_df.select(
        *columns[:start],
        F.expr(f"stack({len(feature_cols)}, {stack_args}) AS (feature, {value_col})"),
        *[name for name in columns[start:] if name not in FEATURES],
    )
