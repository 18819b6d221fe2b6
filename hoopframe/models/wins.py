"""Ridge regression of tournament wins on the features.

Spark aggregates the training data into a correlation matrix. The model can be solved from that
small matrix for any penalty and feature subset, so a hyperparameter search needs no more scans
of the data than a single fit.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoopframe.columns import FEATURES, LABEL, TEAM_SEASON
from hoopframe.functions.numeric import as_double_array, dot_product, double_array, rmse
from hoopframe.operators.correlation import CorrelationMatrix
from hoopframe.operators.joins import lookup_join
from hoopframe.operators.scaling import Scaler
from hoopframe.session import run_concurrently
from hoopframe.sources import files
from hoopframe.sources.league import filter_by_seasons, get_distinct_seasons
from hoopframe.sources.scratch import create_small_dataframe

WEIGHTS_TABLE = "wins_model"
PREDICTIONS_SCHEMA = "season int, team_id bigint, tourney_wins bigint, baseline_wins double, predicted_wins double"
MODELS_SCHEMA = (
    "season int, penalty double, correlation_threshold double,"
    " baseline_wins double, most_wins double, weights array<double>"
)


class Hyperparameters(NamedTuple):
    """Regularization and feature selection settings.

    Attributes:
        penalty: L2 regularization strength, expressed as an equivalent number of training rows.
        correlation_threshold: Drop features whose correlation with an earlier one exceeds this.
    """

    penalty: float = 300.0
    correlation_threshold: float = 1.0


DEFAULT_HYPERPARAMETERS = Hyperparameters()


@dataclass(frozen=True)
class WinsModel:
    """Linear model that predicts wins as the training mean plus a weighted sum of z-scores.

    Predictions are clipped between 0 and ``most_wins``, the maximum training label, so that
    outlier features cannot produce extreme values.
    """

    scaler: Scaler
    baseline: float
    most_wins: float
    weights: tuple[float, ...]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> WinsModel:
        """Load a model from a folder written by ``save``."""
        baseline, max_wins, weights = spark.read.parquet(
            files.join(folder, WEIGHTS_TABLE)
        ).first()
        return cls(Scaler.load(spark, folder), baseline, max_wins, tuple(weights))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the scaler and weights to a folder."""
        self.scaler.save(spark, folder)
        schema = "baseline double, most_wins double, weights array<double>"
        model_df = create_small_dataframe(
            spark, [(self.baseline, self.most_wins, self.weights)], schema
        )
        model_df.write.parquet(
            files.register_output_path(spark, folder, WEIGHTS_TABLE), mode="overwrite"
        )

    def predict(self, features: DataFrame) -> DataFrame:
        """Return the label, baseline and prediction for each row."""
        predictions = self._applied(features)
        return predictions.select(
            *TEAM_SEASON, LABEL, "baseline_wins", "predicted_wins"
        )

    def explain(self, features: DataFrame) -> DataFrame:
        """Return per-team feature contributions, in wins, and global feature importance.

        A team's contributions sum to its unclipped prediction minus the baseline. ``team_rank``
        ranks its features by absolute contribution. ``importance`` is the mean absolute
        contribution over all input rows, and ``overall_rank`` ranks the features by importance.
        """
        feature_arrays = {
            "feature": F.lit(self.scaler.features),
            "feature_value": as_double_array(self.scaler.features),
            "contribution": F.zip_with(
                "point", "weights", lambda z, weight: z * weight
            ),
        }
        abs_contribution = F.abs("contribution")
        rank_window = Window.partitionBy(*TEAM_SEASON).orderBy(
            abs_contribution.desc(), "feature"
        )
        contributions = (
            self._applied(features)
            .withColumns(feature_arrays)
            .select(
                *TEAM_SEASON, "predicted_wins", F.inline(F.arrays_zip(*feature_arrays))
            )
        )
        importances = contributions.groupBy("feature").agg(
            F.avg(abs_contribution).alias("importance")
        )
        sorted_importances = importances.orderBy(F.desc("importance"), "feature").head(
            len(self.weights)
        )
        overall_ranks = create_small_dataframe(
            features.sparkSession,
            [(*row, rank) for rank, row in enumerate(sorted_importances, start=1)],
            "feature string, importance double, overall_rank int",
        )
        ranked = contributions.withColumn("team_rank", F.row_number().over(rank_window))
        return lookup_join(ranked, overall_ranks, ["feature"])

    def _applied(self, features: DataFrame) -> DataFrame:
        model_cols = {
            "baseline_wins": F.lit(self.baseline),
            "most_wins": F.lit(self.most_wins),
            "weights": double_array(self.weights),
        }
        return _with_prediction(
            self.scaler.with_point(features).withColumns(model_cols)
        )


@dataclass(frozen=True)
class TrainingSummary:
    """Sufficient statistics of the training data for fitting a ``WinsModel``."""

    scaler: Scaler
    n_rows: int
    baseline: float
    most_wins: float
    correlations: CorrelationMatrix
    label_covariances: np.ndarray

    @classmethod
    def of(cls, training: DataFrame) -> TrainingSummary:
        """Summarize labelled feature rows. Imputation and scaling are fitted on these rows only."""
        scaler_with_label = Scaler.fit(training, [*FEATURES, LABEL])
        *feature_scales, label_scale = scaler_with_label.scales
        matrix = CorrelationMatrix.of(training, scaler_with_label).values
        n_rows, max_wins = training.agg(F.count("*"), F.max(LABEL)).first()
        return cls(
            scaler=Scaler(tuple(feature_scales)),
            n_rows=n_rows,
            baseline=label_scale.mean,
            most_wins=float(max_wins or 0),
            correlations=CorrelationMatrix(FEATURES, matrix[:-1, :-1]),
            label_covariances=matrix[:-1, -1] * label_scale.deviation,
        )

    def fit(self, params: Hyperparameters = DEFAULT_HYPERPARAMETERS) -> WinsModel:
        """Solve for the ridge weights. Dropped features get a weight of 0."""
        redundant = self.correlations.redundant(params.correlation_threshold)
        selected_indices = [
            index for index, name in enumerate(FEATURES) if name not in redundant
        ]
        penalty_matrix = (
            params.penalty / max(self.n_rows, 1) * np.eye(len(selected_indices))
        )
        weights = np.zeros(len(FEATURES))
        weights[selected_indices] = np.linalg.solve(
            self.correlations.values[np.ix_(selected_indices, selected_indices)]
            + penalty_matrix,
            self.label_covariances[selected_indices],
        )
        return WinsModel(
            self.scaler, self.baseline, self.most_wins, tuple(weights.tolist())
        )


def season_folds(features: DataFrame) -> dict[int, TrainingSummary]:
    """Return leave-one-season-out training summaries, or no folds for fewer than two seasons."""
    seasons = get_distinct_seasons(features)
    if len(seasons) < 2:
        return {}
    summaries = run_concurrently(
        features.sparkSession,
        lambda season: TrainingSummary.of(features.filter(F.col("season") != season)),
        seasons,
    )
    return dict(zip(seasons, summaries, strict=True))


def held_out_predictions(
    features: DataFrame, folds: Mapping[int, TrainingSummary]
) -> DataFrame:
    """Return out-of-fold predictions for each season."""
    predictions = [
        summary.fit().predict(filter_by_seasons(features, [season]))
        for season, summary in folds.items()
    ]
    empty_df = create_small_dataframe(features.sparkSession, [], PREDICTIONS_SCHEMA)
    return reduce(DataFrame.unionByName, predictions, empty_df)


def held_out_errors(
    features: DataFrame,
    folds: Mapping[int, TrainingSummary],
    param_grid: Sequence[Hyperparameters],
) -> DataFrame:
    """Return the cross-validation RMSE per hyperparameter setting, scanning each season once."""
    spark = features.sparkSession
    points = create_small_dataframe(
        spark, [], f"season int, {LABEL} bigint, point array<double>"
    )
    model_rows = []
    for season, summary in folds.items():
        held_out = summary.scaler.with_point(filter_by_seasons(features, [season]))
        points = points.union(held_out.select(points.columns))
        label_stats = (summary.baseline, summary.most_wins)
        model_rows += [
            (season, *params, *label_stats, summary.fit(params).weights)
            for params in param_grid
        ]
    joined = lookup_join(
        points,
        create_small_dataframe(spark, model_rows, MODELS_SCHEMA),
        ["season"],
        "inner",
    )
    return (
        _with_prediction(joined)
        .groupBy(*Hyperparameters._fields)
        .agg(
            F.expr("avg(size(array_remove(weights, 0D))) AS mean_features"),
            F.count("*").alias("n_rows"),
            rmse("predicted_wins", LABEL).alias("rmse"),
            rmse("baseline_wins", LABEL).alias("baseline_rmse"),
        )
    )


def _with_prediction(df: DataFrame) -> DataFrame:
    raw_prediction = F.col("baseline_wins") + dot_product("point", "weights")
    return df.withColumn(
        "predicted_wins", F.least(F.greatest(raw_prediction, F.lit(0)), "most_wins")
    )
