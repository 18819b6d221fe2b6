"""Null imputation and standardization. Fitting is a separate step so seasons can be held out."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopframe.columns import FEATURES, MEAN_IMPUTED_COLUMNS
from hoopframe.functions.numeric import as_double_array, double_sql, variance
from hoopframe.sources import files
from hoopframe.sources.scratch import create_small_dataframe

SCALES_TABLE = "feature_scales"
SCALES_SCHEMA = "feature string, fill double, mean double, deviation double"


class FeatureScale(NamedTuple):
    """A feature's fill value, and its mean and population standard deviation after imputation."""

    feature: str
    fill: float = 0.0
    mean: float = 0.0
    deviation: float = 0.0

    def filled_sql(self) -> str:
        """Return SQL that replaces the feature's nulls with its fill value."""
        return f"coalesce(double({self.feature}), {double_sql(self.fill)})"

    def z_score_sql(self, value_sql: str | None = None) -> str:
        """Return SQL for the z-score of ``value_sql``, which defaults to the imputed feature.

        If the standard deviation is zero, the value is only centred.
        """
        centred = f"({value_sql or self.filled_sql()} - {double_sql(self.mean)})"
        return f"{centred} / {double_sql(self.deviation or 1.0)}"


@dataclass(frozen=True)
class Scaler:
    """Fitted imputation and scaling parameters, applied as a projection with no shuffle."""

    scales: tuple[FeatureScale, ...]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str] = FEATURES,
        mean_filled: Collection[str] = MEAN_IMPUTED_COLUMNS,
    ) -> Scaler:
        """Fit in one pass. The fill value is the mean for ``mean_filled`` features, otherwise 0."""
        moments = (
            df.select(
                F.posexplode(as_double_array(features)).alias("position", "value")
            )
            .groupBy("position")
            .agg(
                F.expr("count_if(value IS NULL) / count(*) AS gap_share"),
                # Floating-point error in avg() could give a constant feature non-zero variance.
                F.expr("IF(min(value) = max(value), min(value), avg(value)) AS mean"),
                variance("value").alias("variance"),
            )
            .filter("gap_share < 1")
        )
        scales = [FeatureScale(name) for name in features]
        for position, null_fraction, mean, observed_variance in moments.collect():
            name = features[position]
            fill_value = mean if name in mean_filled else 0.0
            imputed_variance = (1 - null_fraction) * (
                observed_variance + null_fraction * (fill_value - mean) ** 2
            )
            imputed_mean = mean + null_fraction * (fill_value - mean)
            scales[position] = FeatureScale(
                name, fill_value, imputed_mean, imputed_variance**0.5
            )
        return cls(tuple(scales))

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> Scaler:
        """Load a scaler that ``save`` wrote to ``directory``."""
        rows = spark.read.parquet(files.join(directory, SCALES_TABLE)).collect()
        return cls(tuple(FeatureScale(*values) for _, *values in sorted(rows)))

    def save(self, spark: SparkSession, directory: str) -> None:
        """Write the fitted parameters to ``directory`` as Parquet, one row per feature."""
        rows = [
            (feature_no, *scale)
            for feature_no, scale in enumerate(self.scales, start=1)
        ]
        scales_df = create_small_dataframe(
            spark, rows, f"feature_no int, {SCALES_SCHEMA}"
        )
        scales_df.coalesce(1).write.parquet(
            files.register_output_path(spark, directory, SCALES_TABLE), mode="overwrite"
        )

    @property
    def features(self) -> list[str]:
        """The feature names, in order."""
        return [scale.feature for scale in self.scales]

    def fill(self, df: DataFrame) -> DataFrame:
        """Impute nulls in every feature column."""
        return df.withColumns({s.feature: F.expr(s.filled_sql()) for s in self.scales})

    def standardize(self, df: DataFrame) -> DataFrame:
        """Impute nulls and convert every feature column to z-scores."""
        return df.withColumns({s.feature: F.expr(s.z_score_sql()) for s in self.scales})

    def with_point(self, df: DataFrame) -> DataFrame:
        """Add ``point``, an array of the row's z-scores, leaving the feature columns unchanged."""
        z_scores = ", ".join(scale.z_score_sql() for scale in self.scales)
        return df.withColumn("point", F.expr(f"array({z_scores})"))


def build_null_report(
    df: DataFrame, mean_filled: Collection[str] = MEAN_IMPUTED_COLUMNS
) -> DataFrame:
    """Report null counts per column before and after mean imputation, and the mean used, if any."""
    structs_sql = ", ".join(
        f"struct('{name}' AS column_name, {column_no} AS column_no, "
        f"count(*) - count({name}) AS nulls_before, "
        f"{f'avg({name})' if name in mean_filled else 'double(NULL)'} AS fill_mean)"
        for column_no, name in enumerate(df.columns, start=1)
    )
    return (
        df.selectExpr(f"array({structs_sql}) AS entries")
        .select(F.inline("entries"))
        .withColumn("nulls_after", F.expr("IF(fill_mean IS NULL, nulls_before, 0)"))
    )
