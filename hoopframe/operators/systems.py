"""Operators for comparing and combining rating systems."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopframe.columns import TEAM_SEASON
from hoopframe.operators.joins import team_join_keys, lookup_join
from hoopframe.operators.ordering import with_cumulative_counts
from hoopframe.operators.rankings import (
    SEASON_DAY_KEY,
    filter_published_before,
    get_snapshot_days,
)
from hoopframe.sources.scratch import materialize

SEASON_SYSTEM_KEY = ("season", "system_name")
RANKING_LIST_KEY = (*SEASON_SYSTEM_KEY, "ranking_day_num")


def compute_coverage(rankings: DataFrame, cutoff_day: int) -> DataFrame:
    """Summarize each system's publication days before the cutoff and snapshot-day team count."""
    publication_days = materialize(
        filter_published_before(rankings, cutoff_day)
        .select(*RANKING_LIST_KEY)
        .distinct()
    )
    snapshot_days = materialize(get_snapshot_days(publication_days, cutoff_day))
    publication_stats = publication_days.groupBy(*SEASON_SYSTEM_KEY).agg(
        F.max("ranking_day_num").alias("last_day"), F.count("*").alias("n_days")
    )
    snapshot_team_counts = (
        lookup_join(
            _filter_ranked_before(rankings, cutoff_day),
            snapshot_days,
            SEASON_DAY_KEY,
            "left_semi",
        )
        .groupBy(*SEASON_SYSTEM_KEY)
        .agg(F.count_distinct("team_id").alias("n_teams"))
    )
    return (
        publication_stats.join(snapshot_team_counts, list(SEASON_SYSTEM_KEY), "left")
        .join(snapshot_days, "season")
        .selectExpr(
            *SEASON_SYSTEM_KEY,
            "ranking_day_num AS snapshot_day",
            "last_day",
            "n_days",
            "coalesce(n_teams, 0) AS n_snapshot_teams",
        )
    )


def get_final_rankings(rankings: DataFrame, cutoff_day: int) -> DataFrame:
    """Return each system's latest rankings before the cutoff, one non-null ``rank`` per team."""
    ranked = _filter_ranked_before(rankings, cutoff_day)
    latest_days = materialize(
        ranked.groupBy(*SEASON_SYSTEM_KEY).agg(
            F.max("ranking_day_num").alias("ranking_day_num")
        )
    )
    return (
        lookup_join(ranked, latest_days, RANKING_LIST_KEY, "left_semi")
        .groupBy(*SEASON_SYSTEM_KEY, "team_id")
        .agg(F.max("ordinal_rank").alias("rank"))
    )


def compute_accuracy(
    final_rankings: DataFrame, tourney_results: DataFrame
) -> DataFrame:
    """Compute each system's accuracy at predicting tournament games. Tied ranks count as half."""
    materialized_rankings = materialize(final_rankings)
    outcomes = tourney_results.groupBy("season", "w_team_id", "l_team_id").count()
    with_winner_rank = lookup_join(
        outcomes,
        materialized_rankings.withColumnRenamed("rank", "w_rank"),
        team_join_keys("w_team_id"),
        "inner",
    )
    with_both_ranks = lookup_join(
        with_winner_rank,
        materialized_rankings.withColumnRenamed("rank", "l_rank"),
        {**team_join_keys("l_team_id"), "system_name": "system_name"},
        "inner",
    )
    return (
        with_both_ranks.groupBy(*SEASON_SYSTEM_KEY)
        .agg(
            F.sum("count").alias("n_games"),
            F.expr("sum(IF(w_rank < l_rank, count, 0)) AS n_correct"),
            F.expr("sum(IF(w_rank = l_rank, count, 0)) AS n_tied"),
        )
        .withColumn("accuracy", F.expr("(n_correct + n_tied / 2) / n_games"))
    )


def compute_consensus_ranking(final_rankings: DataFrame) -> DataFrame:
    """Aggregate final ranks across systems and rank teams by mean rank within each season."""
    rank_stats = final_rankings.groupBy(*TEAM_SEASON).agg(
        F.count("*").alias("n_systems"),
        F.avg("rank").alias("mean_rank"),
        F.median("rank").alias("median_rank"),
        F.min("rank").alias("best_rank"),
        F.max("rank").alias("worst_rank"),
    )
    with_counts = with_cumulative_counts(rank_stats, ["season"], "mean_rank")
    return with_counts.selectExpr(*rank_stats.columns, "n_before + 1 AS consensus_rank")


def compute_rank_movement(rankings: DataFrame, cutoff_day: int) -> DataFrame:
    """Summarize rank changes per season, system and team. A positive move is an improvement."""
    group_keys = (*SEASON_SYSTEM_KEY, "team_id")
    previous_rank = F.lag("rank").over(
        Window.partitionBy(*group_keys).orderBy("ranking_day_num")
    )
    return (
        _filter_ranked_before(rankings, cutoff_day)
        .groupBy(*group_keys, "ranking_day_num")
        .agg(F.max("ordinal_rank").alias("rank"))
        .withColumn("move", previous_rank.cast("bigint") - F.col("rank"))
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("n_lists"),
            F.min_by("rank", "ranking_day_num").alias("first_rank"),
            F.max_by("rank", "ranking_day_num").alias("last_rank"),
            F.min("rank").alias("best_rank"),
            F.max("move").alias("best_move"),
            F.min("move").alias("worst_move"),
            F.max_by("move", "ranking_day_num").alias("last_move"),
        )
    )


def estimate_team_counts(rankings: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimate distinct ranked teams per season and system. Null grouping keys mark totals.

    HyperLogLog sketches are built once and merged for the totals. With ``lg_config_k=14``, the
    relative standard error is below 1%.
    """
    return (
        rankings.filter("ordinal_rank IS NOT NULL")
        .groupBy(*SEASON_SYSTEM_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("team_id", lg_config_k).alias("teams"),
        )
        .cube(*SEASON_SYSTEM_KEY)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("teams")).alias("approx_teams"),
        )
    )


def _filter_ranked_before(rankings: DataFrame, cutoff_day: int) -> DataFrame:
    return filter_published_before(rankings, cutoff_day).filter(
        "ordinal_rank IS NOT NULL"
    )
