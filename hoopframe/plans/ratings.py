"""Jobs that compute team ratings from each season's graph of game results."""

from pyspark.sql import DataFrame, SparkSession

from hoopframe.operators.games import with_efficiency
from hoopframe.plans.workflow import Workflow
from hoopframe.ratings import components, elo, mutual
from hoopframe.settings import DEFAULT_SETTINGS, Settings


def iterated_adjusted_efficiency(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute opponent-adjusted offensive and defensive efficiency, iterating until convergence."""
    contests = Workflow.read(spark, data_dir, settings).contests
    return mutual.compute_adjusted_efficiency(
        with_efficiency(contests, settings.free_throw_weight)
    )


def margin_ratings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute team ratings whose difference is the expected point margin on a neutral court."""
    return mutual.compute_margin_ratings(
        Workflow.read(spark, data_dir, settings).contests
    )


def elo_ratings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each team's pre-tournament Elo rating using weekly updates."""
    return elo.compute_elo_ratings(Workflow.read(spark, data_dir, settings).contests)


def win_graph_ratings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute PageRank on the win graph, rating each team by the opponents it beat."""
    return mutual.compute_pagerank_ratings(
        Workflow.read(spark, data_dir, settings).contests
    )


def paired_comparison_strengths(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit Bradley-Terry strengths to game outcomes; the ratio of two strengths gives the win odds."""
    return mutual.compute_bradley_terry_strengths(
        Workflow.read(spark, data_dir, settings).contests
    )


def schedule_components(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find the schedule graph's connected components; ratings are not comparable across them."""
    return components.find_connected_components(
        Workflow.read(spark, data_dir, settings).games
    )
