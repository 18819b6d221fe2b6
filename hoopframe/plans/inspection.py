"""Jobs that expose intermediate feature data, for validating a run or tracing a value."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopframe.columns import SCORES, TEAM_GAME, TEAM_SEASON
from hoopframe.operators import form, rankings, tournament
from hoopframe.operators.ordering import top_n_per_group
from hoopframe.plans.workflow import Workflow
from hoopframe.settings import DEFAULT_SETTINGS, Settings

PREVIEW_ROWS = 5


def latest_ranking_day(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each season's snapshot day: the latest ranking day of any system before the cutoff."""
    workflow = Workflow.read(spark, data_dir, settings)
    return rankings.get_snapshot_days(workflow.league.rankings, settings.cutoff_day)


def top_ranked_teams(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the teams that count as top opponents in each season, best first."""
    workflow = Workflow.read(spark, data_dir, settings)
    return workflow.named(
        workflow.top_teams.select("season", "place", "team_id", "sel_rank")
    )


def top_opponent_flag(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Mark the team-games that count towards the win rate against top opponents."""
    workflow = Workflow.read(spark, data_dir, settings)
    return form.with_top_opponent_flag(
        workflow.team_games.select(*TEAM_GAME), workflow.top_teams
    )


def last_ten_games(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the games used for each team's recent win rate, ranked by recency."""
    team_games = Workflow.read(spark, data_dir, settings).team_games
    recent_games = form.latest_games(
        team_games, settings.recent_games, tie_breaks=SCORES
    )
    return recent_games.select(*TEAM_SEASON, "recency", *form.GAME_ORDER, *SCORES)


def tourney_wins(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count each tournament team's wins and flag whether its tournament has results."""
    workflow = Workflow.read(spark, data_dir, settings)
    results = workflow.league.tourney_results
    return tournament.with_results_flag(
        tournament.with_tourney_wins(workflow.field, results), results
    )


def feature_join(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the wide feature table before rounding, preserving small differentials."""
    workflow = Workflow.for_features(spark, data_dir, settings)
    labelled_df = tournament.with_tourney_wins(
        workflow.unrounded_features, workflow.league.tourney_results
    )
    return workflow.named(labelled_df)


def season_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count tournament teams, games included and excluded by the cutoff, and active teams per season."""
    workflow = Workflow.read(spark, data_dir, settings)
    before_cutoff = F.col("day_num") < settings.cutoff_day
    entrant_counts = workflow.field.groupBy("season").agg(
        F.count("*").alias("n_tourney_teams")
    )
    game_counts = workflow.league.games.groupBy("season").agg(
        F.count_if(before_cutoff).alias("n_games"),
        F.count_if(~before_cutoff).alias("n_games_cut"),
    )
    team_counts = workflow.team_games.groupBy("season").agg(
        F.count_distinct("team_id").alias("n_teams")
    )
    return (
        entrant_counts.join(game_counts, "season", "full")
        .join(team_counts, "season", "left")
        .fillna(0)
    )


def stage_preview(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each season's first five team-games with team names, for spot checks."""
    workflow = Workflow.read(spark, data_dir, settings)
    sort_cols = map(
        F.asc_nulls_last, ("day_num", "team_id", "opp_id", "win", *SCORES, "team_loc")
    )
    preview_df = top_n_per_group(
        workflow.team_games, ["season"], list(sort_cols), PREVIEW_ROWS, "row_no"
    )
    return workflow.named(
        preview_df.select(
            "season",
            "row_no",
            "day_num",
            "team_id",
            "opp_id",
            *SCORES,
            "team_loc",
            "win"
        )
    )
