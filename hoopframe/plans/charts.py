"""Jobs that aggregate game and team data into small summary tables for charts."""

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopframe.columns import LABEL, SCORES, TEAM_SEASON, VENUE_WIN_RATES
from hoopframe.functions.numeric import STABLE_DECIMALS, round_half_even
from hoopframe.operators import distributions, form, strength, tournament
from hoopframe.operators.distributions import DEFAULT_BINS, unpivot_measures
from hoopframe.operators.scaling import Scaler
from hoopframe.plans.workflow import Workflow
from hoopframe.settings import DEFAULT_SETTINGS, Settings
from hoopframe.sources.scratch import materialize

SEASON_KEY = ("season",)
SEASON_MEASURE_KEY = ("season", "measure")
SCORING_DIFF_COLUMN = "points_scored_diff"
SEED_BINS = 16
QUANTILE_PERCENTS = (1, 5, 25, 50, 75, 95, 99)


def game_histograms(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Bin each season's game days, scores, defensive efficiency and scoring differentials."""
    workflow = Workflow.read(spark, data_dir, settings)
    measures = ("day_num", *SCORES, "team_de", SCORING_DIFF_COLUMN)
    game_stats = (
        strength.with_scoring_differentials(workflow.metrics)
        .withColumn(
            "day_num", F.expr("IF(win = 1, day_num, NULL)")
        )  # Count each game once
        .select("season", *measures)
    )
    unpivoted = unpivot_measures(materialize(game_stats), SEASON_KEY, measures)
    return distributions.histogram(unpivoted, SEASON_MEASURE_KEY)


def team_histograms(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Bin each season's mean scores, adjusted scoring, ranks and seeds."""
    workflow = Workflow.read(spark, data_dir, settings)
    scoring_columns = ("team_score", SCORING_DIFF_COLUMN)
    means = strength.compute_season_means(
        strength.with_scoring_differentials(workflow.team_games), scoring_columns
    )
    # Round off floating-point summation error, which could spread equal values across all bins.
    means = means.withColumn(
        SCORING_DIFF_COLUMN, round_half_even(SCORING_DIFF_COLUMN, STABLE_DECIMALS)
    )
    unpivoted = (
        unpivot_measures(means, SEASON_KEY, scoring_columns)
        .unionByName(unpivot_measures(workflow.snapshot, SEASON_KEY, ["sel_rank"]))
        .unionByName(unpivot_measures(workflow.seeds, SEASON_KEY, ["seed_number"]))
    )
    n_bins = F.when(F.col("measure") == "seed_number", SEED_BINS).otherwise(
        DEFAULT_BINS
    )
    return distributions.histogram(materialize(unpivoted), SEASON_MEASURE_KEY, n_bins)


def standardized_diff_histogram(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Bin the standardized scoring differentials of tournament teams across all seasons.

    The integer-valued differentials are binned first and only the bin edges are standardized, so
    floating-point error cannot move a team into an adjacent bin.
    """
    differentials = materialize(
        _compute_tourney_scoring_diff(Workflow.read(spark, data_dir, settings))
    )
    scaler = Scaler.fit(differentials, [SCORING_DIFF_COLUMN])
    bins = distributions.histogram(
        unpivot_measures(scaler.fill(differentials), (), [SCORING_DIFF_COLUMN]),
        ["measure"],
    )
    (scale,) = scaler.scales
    edges = {edge: F.expr(scale.z_score_sql(edge)) for edge in ("bin_low", "bin_high")}
    return bins.withColumns(edges).drop("measure")


def win_rate_box_stats(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute per-season box plot statistics for overall, home, away and neutral win rates."""
    win_rates = form.split_win_rates(
        Workflow.read(spark, data_dir, settings).team_games
    )
    return distributions.box_plot_stats(
        unpivot_measures(win_rates, SEASON_KEY, VENUE_WIN_RATES), SEASON_MEASURE_KEY
    )


def points_diff_by_tourney_wins(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute box plot statistics for adjusted scoring by season and tournament win count."""
    workflow = Workflow.read(spark, data_dir, settings)
    labelled = tournament.with_tourney_wins(
        _compute_tourney_scoring_diff(workflow), workflow.league.tourney_results
    )
    group_keys = ("season", LABEL)
    return distributions.box_plot_stats(
        unpivot_measures(labelled, group_keys, [SCORING_DIFF_COLUMN]), group_keys
    )


def score_vs_defence_density(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build a 2D histogram of team-games: points scored vs. the opponent's mean points allowed."""
    team_games = Workflow.read(spark, data_dir, settings).team_games
    mean_points_allowed = strength.compute_season_means(team_games, ["opp_score"])
    points = strength.with_opponent_averages(
        team_games, mean_points_allowed
    ).selectExpr("season", "team_score AS x", "opp_score_oppavg AS y")
    return distributions.density_grid(materialize(points), SEASON_KEY)


def feature_pair_density(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build pairwise 2D histograms of adjusted scoring, rank and wins for tournament teams."""
    workflow = Workflow.read(spark, data_dir, settings)
    ranked = _compute_tourney_scoring_diff(workflow).join(
        workflow.snapshot, list(TEAM_SEASON), "left"
    )
    teams = materialize(
        tournament.with_tourney_wins(ranked, workflow.league.tourney_results)
    )
    feature_pairs = list(
        combinations_with_replacement((SCORING_DIFF_COLUMN, "sel_rank", LABEL), 2)
    )
    stack_args = ", ".join(f"'{x}', '{y}', {x}, {y}" for x, y in feature_pairs)
    points = teams.selectExpr(
        "season", f"stack({len(feature_pairs)}, {stack_args}) AS (x_name, y_name, x, y)"
    )
    return distributions.density_grid(points, ("season", "x_name", "y_name"))


def approx_metric_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate each season's quantiles of per-game points, efficiency, shooting and pace."""
    metrics = Workflow.read(spark, data_dir, settings).metrics
    unpivoted = unpivot_measures(
        metrics, SEASON_KEY, ("team_score", "team_oe", "team_efg_pct", "pace")
    )
    return distributions.approximate_quantiles(
        unpivoted, SEASON_MEASURE_KEY, QUANTILE_PERCENTS
    )


def _compute_tourney_scoring_diff(workflow: Workflow) -> DataFrame:
    """Compute tournament teams' rounded scoring differentials without building other features."""
    differentials = strength.with_scoring_differentials(workflow.team_games)
    return (
        strength.compute_season_means(differentials, [SCORING_DIFF_COLUMN])
        .join(workflow.field, list(TEAM_SEASON))
        .withColumn(
            SCORING_DIFF_COLUMN, round_half_even(SCORING_DIFF_COLUMN, denoise=True)
        )
    )
