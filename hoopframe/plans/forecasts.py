"""Model training and prediction jobs. Prediction rows are never used to fit imputation or models.

The test season is the latest season with tournament results. Models are trained on earlier
completed seasons and applied to the test season and to seasons with an upcoming tournament.
"""

import logging
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopframe.columns import LABEL, TEAM_SEASON
from hoopframe.models import clusters, margins, matchups, neighbours, wins
from hoopframe.models.pca import PrincipalComponents
from hoopframe.operators import brackets, strength, tournament
from hoopframe.operators.features import split_latest_season
from hoopframe.operators.joins import lookup_join
from hoopframe.operators.scaling import Scaler
from hoopframe.plans.reporting import report_rmse
from hoopframe.plans.workflow import Workflow
from hoopframe.settings import DEFAULT_SETTINGS, Settings
from hoopframe.sources import files
from hoopframe.sources.league import (
    League,
    filter_by_seasons,
    get_distinct_seasons,
    get_table_path,
)
from hoopframe.sources.scratch import materialize, resolve_output_dir
from hoopframe.sources.season_table import SeasonTable

log = logging.getLogger(__name__)

N_NEIGHBOURS = 5
N_STYLES = 6
STYLE_FEATURES = ("pace", "team_fga3", "team_fta", "team_or", "opp_to")
N_COMPONENTS = 10
COMPONENT_SCORES_TABLE = "component_scores"

REG_PARAMS = (10.0, 100.0, 300.0, 1000.0, 3000.0)
CORRELATION_THRESHOLDS = (0.7, 0.8, 0.9, 1.0)


def predict_tourney_wins(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict each team's tournament wins from the test season onward."""
    workflow = Workflow.for_features(spark, data_dir, settings)
    train_df, inference_df = _split_at_test_season(workflow)
    predictions = materialize(
        wins.TrainingSummary.of(train_df).fit().predict(inference_df)
    )
    if train_df.isEmpty():
        return predictions.limit(0)
    test_predictions = tournament.filter_played_seasons(
        predictions, workflow.league.tourney_results
    )
    report_rmse(test_predictions, LABEL, "predicted_wins", "baseline_wins")
    return predictions


def feature_importance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute feature contributions to predicted tournament wins, per team and overall."""
    train_df, inference_df = _split_at_test_season(
        Workflow.for_features(spark, data_dir, settings)
    )
    explain_df = inference_df.limit(0) if train_df.isEmpty() else inference_df
    return wins.TrainingSummary.of(train_df).fit().explain(explain_df)


def season_cross_validation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict tournament wins with leave-one-season-out cross-validation on completed seasons."""
    features = materialize(
        Workflow.for_features(spark, data_dir, settings).played_features
    )
    predictions = materialize(
        wins.held_out_predictions(features, wins.season_folds(features))
    )
    report_rmse(predictions, LABEL, "predicted_wins", "baseline_wins")
    return predictions


def tune_tourney_model(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Grid-search regularization and correlation thresholds on held-out seasons.

    Returns one row per combination. The best model is refitted on all completed seasons and
    saved for ``WinsModel.load``.
    """
    features = materialize(
        Workflow.for_features(spark, data_dir, settings).played_features
    )
    param_grid = [
        wins.Hyperparameters(*params)
        for params in product(REG_PARAMS, CORRELATION_THRESHOLDS)
    ]
    cv_results = materialize(
        wins.held_out_errors(features, wins.season_folds(features), param_grid)
    )
    best_row = cv_results.orderBy(
        "rmse", "correlation_threshold", F.desc("penalty")
    ).first()
    if best_row is None:
        return cv_results.withColumn("is_best", F.lit(False))
    best_params = wins.Hyperparameters(best_row.penalty, best_row.correlation_threshold)
    model_dir = resolve_output_dir(spark, output_dir)
    wins.TrainingSummary.of(features).fit(best_params).save(spark, model_dir)
    log.info(
        "Saved %s, with a held-out error of %.4f, in %s",
        best_params,
        best_row.rmse,
        model_dir,
    )
    is_best = F.array(*wins.Hyperparameters._fields) == F.lit(list(best_params))
    return cv_results.withColumn("is_best", is_best)


def predict_matchup_winner(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict the win probability for every possible matchup from the test season onward."""
    workflow = Workflow.for_features(spark, data_dir, settings)
    return matchups.win_probabilities(
        _fit_team_strengths(workflow), workflow.league.tourney_seeds
    )


def bracket_advancement_odds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each entrant's probability of reaching each round from predicted win probabilities.

    Uses the ``tourney_draw`` table if it exists; otherwise derives the draw from the seed codes.
    """
    workflow = Workflow.for_features(spark, data_dir, settings)
    if files.exists(spark, get_table_path(data_dir, "tourney_draw")):
        draw = brackets.normalize_published_draw(
            workflow.league.open_table("tourney_draw")
        )
    else:
        draw = brackets.build_draw(workflow.league.tourney_seeds)
    return brackets.advancement_odds(_compute_advancement_probabilities(workflow, draw))


def pick_brackets(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Select the bracket picks that maximize expected points, from the test season onward.

    A correct pick earns 1 point in the play-in, doubling in each later round. For completed
    tournaments, each pick is flagged as correct or incorrect.
    """
    workflow = Workflow.for_features(spark, data_dir, settings)
    draw = workflow.league.open_table("tourney_draw")
    picks = brackets.best_picks(
        _compute_advancement_probabilities(
            workflow, brackets.normalize_published_draw(draw)
        )
    )
    return brackets.with_outcomes(picks, draw, workflow.league.tourney_results)


def predict_game_margin(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict the margin of each game in the latest season using only pre-game data."""
    league = League.read(spark, data_dir, settings.seasons)
    examples = materialize(margins.build_game_examples(league.games))
    seasons = get_distinct_seasons(examples)
    weights = margins.fit_weights(filter_by_seasons(examples, seasons[:-1]))
    predictions = margins.predict_margins(
        filter_by_seasons(examples, seasons[-1:]), weights
    )
    report_rmse(predictions, "margin", "predicted_margin", baseline="0")
    return predictions


def similar_past_teams(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find each latest-season entrant's nearest neighbours among past entrants, with their wins."""
    features = materialize(
        Workflow.for_features(spark, data_dir, settings).labelled_features
    )
    historical_df, latest_df = split_latest_season(
        Scaler.fit(features).with_point(features)
    )
    matches = neighbours.nearest(latest_df, historical_df, N_NEIGHBOURS).select(
        *TEAM_SEASON, "neighbor_no", "past_season", "past_team_id", "distance"
    )
    outcomes = historical_df.selectExpr(*TEAM_SEASON, f"{LABEL} AS past_tourney_wins")
    return lookup_join(
        matches, outcomes, {"past_season": "season", "past_team_id": "team_id"}
    )


def team_style_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cluster team-seasons into six styles by pace, shot selection, rebounds and forced turnovers."""
    metrics = Workflow.read(spark, data_dir, settings).metrics
    season_means = strength.compute_season_means(metrics, STYLE_FEATURES).dropna()
    return clusters.cluster(season_means, STYLE_FEATURES, N_STYLES)


def feature_principal_components(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit a ten-component PCA, write each team's component scores and return the loadings."""
    features = materialize(Workflow.for_features(spark, data_dir, settings).features)
    pca = PrincipalComponents.fit(features, N_COMPONENTS)
    scores_table = SeasonTable(
        spark, resolve_output_dir(spark, output_dir), COMPONENT_SCORES_TABLE
    )
    scores_table.write(pca.scores(features))
    return pca.to_table(spark)


def _split_at_test_season(workflow: Workflow) -> tuple[DataFrame, DataFrame]:
    """Split features into training rows and inference rows (the test season onward)."""
    features = materialize(workflow.labelled_features)
    played_seasons = get_distinct_seasons(workflow.league.tourney_results)
    return filter_by_seasons(features, played_seasons[:-1]), _filter_from_test_season(
        features, played_seasons
    )


def _filter_from_test_season(df: DataFrame, played_seasons: list[int]) -> DataFrame:
    return (
        df.filter(F.col("season") >= played_seasons[-1])
        if played_seasons
        else df.limit(0)
    )


def _fit_team_strengths(workflow: Workflow) -> DataFrame:
    train_df, inference_df = _split_at_test_season(workflow)
    results = workflow.league.tourney_results
    strengths = materialize(
        matchups.MatchupModel.fit(train_df, results).strengths(inference_df)
    )
    log.info("Log loss in the test season: %s", matchups.log_loss(strengths, results))
    return strengths


def _compute_advancement_probabilities(
    workflow: Workflow, draw: DataFrame
) -> DataFrame:
    """Compute advancement probabilities, imputing average strength for entrants with no games."""
    inference_draw = _filter_from_test_season(
        draw, get_distinct_seasons(workflow.league.tourney_results)
    )
    entrants = lookup_join(
        inference_draw, _fit_team_strengths(workflow), TEAM_SEASON
    ).fillna({"strength": 0.0})
    return brackets.with_advancement_probabilities(entrants)
