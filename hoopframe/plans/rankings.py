"""Jobs that evaluate published rankings, to help choose the system used for the rank feature."""

from pyspark.sql import DataFrame, SparkSession

from hoopframe.operators import rankings, systems
from hoopframe.operators.agreement import pairwise_rank_agreement
from hoopframe.settings import DEFAULT_SETTINGS, Settings
from hoopframe.sources.league import League


def ranking_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report which systems published on each season's snapshot day and how many teams they ranked."""
    league = League.read(spark, data_dir, settings.seasons)
    return systems.compute_coverage(league.rankings, settings.cutoff_day)


def rank_at_game_time(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join each game to both teams' latest ranks as of the game day."""
    league = League.read(spark, data_dir, settings.seasons)
    rank_periods = rankings.build_rank_periods(league.rankings, settings.ranking_system)
    ranked_df = rankings.with_ranks_at_game_time(league.games, rank_periods)
    return ranked_df.select(
        *rankings.GAME_RESULT_COLUMNS, "w_rank", "w_rank_day", "l_rank", "l_rank_day"
    )


def rank_movement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize each team's rank changes per system and season."""
    league = League.read(spark, data_dir, settings.seasons)
    return systems.compute_rank_movement(league.rankings, settings.cutoff_day)


def ranking_system_accuracy(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure how accurately each system's final rankings predicted tournament game winners."""
    league = League.read(spark, data_dir, settings.seasons)
    final_rankings = systems.get_final_rankings(league.rankings, settings.cutoff_day)
    return systems.compute_accuracy(final_rankings, league.tourney_results)


def consensus_ranking(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate all systems' final rankings into one consensus rank per team and season."""
    league = League.read(spark, data_dir, settings.seasons)
    return systems.compute_consensus_ranking(
        systems.get_final_rankings(league.rankings, settings.cutoff_day)
    )


def ranking_system_agreement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure pairwise agreement between the systems' final rankings."""
    league = League.read(spark, data_dir, settings.seasons)
    return pairwise_rank_agreement(
        systems.get_final_rankings(league.rankings, settings.cutoff_day)
    )


def approx_ranked_team_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the number of distinct teams each system ranks, per season and overall."""
    return systems.estimate_team_counts(
        League.read(spark, data_dir, settings.seasons).rankings
    )
