"""Logging helpers. Each collects only a few summary rows to the driver, never a full table."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopframe.functions.numeric import rmse
from hoopframe.operators.scaling import build_null_report

log = logging.getLogger(__name__)

MAX_LOGGED_EXAMPLES = 5


def report_rows_per_season(df: DataFrame, description: str) -> dict[int, int]:
    """Log and return the number of rows in each season."""
    counts = dict(sorted(df.groupBy("season").count().collect()))
    log.info("%s per season: %s", description, counts)
    return counts


def report_invalid_seeds(seeds: DataFrame) -> int:
    """Return the number of unparseable seed codes, logging a warning with examples if any exist."""
    invalid_df = seeds.filter("seed_number IS NULL").select(
        "season", "team_id", "seed_code"
    )
    count = invalid_df.count()
    if count:
        examples = invalid_df.orderBy("season", "team_id").head(MAX_LOGGED_EXAMPLES)
        log.warning("Seed codes without usable digits: %d, such as %s", count, examples)
    return count


def report_remaining_nulls(features: DataFrame) -> dict[str, int]:
    """Log and return per-column null counts after mean imputation and before zero filling."""
    remaining_nulls = build_null_report(features).filter(F.col("nulls_after") > 0)
    counts = dict(remaining_nulls.select("column_name", "nulls_after").collect())
    log.info("Nulls left after the mean fill: %s", counts)
    return counts


def report_sample(df: DataFrame, description: str) -> None:
    """Log the first few rows, ordered by season and team."""
    for row in df.orderBy("season", "team_id").head(MAX_LOGGED_EXAMPLES):
        log.info("Sample of %s: %s", description, row.asDict())


def report_rmse(
    df: DataFrame, label_col: str, prediction_col: str, baseline: str
) -> None:
    """Log the per-season RMSE of the predictions and of the baseline."""
    metrics = df.groupBy("season").agg(
        rmse(prediction_col, label_col), rmse(baseline, label_col)
    )
    for season, model_rmse, baseline_rmse in sorted(metrics.collect()):
        log.info(
            "RMSE of %s in %d: %.4f, baseline %.4f",
            prediction_col,
            season,
            model_rmse,
            baseline_rmse,
        )
