"""Jobs that analyze tournament matchups and performance relative to seed."""

from pyspark.sql import DataFrame, SparkSession

from hoopframe.operators import brackets, schedule, tournament
from hoopframe.plans.workflow import Workflow
from hoopframe.settings import DEFAULT_SETTINGS, Settings


def bracket_matchup_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute feature differences for each possible bracket matchup, with the result if played."""
    flow = Workflow.for_features(spark, data_dir, settings)
    league = flow.league
    return brackets.matchup_features(
        flow.features, league.tourney_seeds, league.tourney_results
    )


def common_opponents(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare the two teams in each tournament game by their results against common opponents."""
    flow = Workflow.read(spark, data_dir, settings)
    return schedule.compute_common_opponent_stats(
        flow.contests, flow.league.tourney_results
    )


def seed_matchup_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate upsets and margins for each historical seed matchup."""
    flow = Workflow.read(spark, data_dir, settings)
    return tournament.compute_seed_matchup_stats(
        flow.seeds, flow.league.tourney_results
    )


def wins_above_seed(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each team's tournament wins with the expected wins for its seeds."""
    flow = Workflow.read(spark, data_dir, settings)
    return flow.named(
        tournament.compute_wins_above_seed(flow.seeds, flow.league.tourney_results)
    )
