"""Ranking operators: the pre-tournament snapshot, top teams and point-in-time rank lookups."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopframe.columns import TEAM_SEASON
from hoopframe.operators.joins import team_join_keys, lookup_join
from hoopframe.operators.ordering import top_n_per_group

SEASON_DAY_KEY = ("season", "ranking_day_num")
GAME_RESULT_COLUMNS = ("season", "day_num", "w_team_id", "l_team_id")


def filter_published_before(rankings: DataFrame, cutoff_day: int) -> DataFrame:
    """Filter to rankings published strictly before ``cutoff_day``."""
    return rankings.filter(F.col("ranking_day_num") < cutoff_day)


def filter_by_system(rankings: DataFrame, system: str) -> DataFrame:
    """Filter to one rating system. The match is case- and whitespace-sensitive."""
    return rankings.filter(F.col("system_name") == system)


def get_snapshot_days(rankings: DataFrame, cutoff_day: int) -> DataFrame:
    """Return each season's latest ranking day before the cutoff, across all systems."""
    return (
        filter_published_before(rankings, cutoff_day)
        .groupBy("season")
        .agg(F.max("ranking_day_num").alias("ranking_day_num"))
    )


def get_ranks_on_days(
    rankings: DataFrame, day_by_season: Mapping[int, int], system: str
) -> DataFrame:
    """Return one system's team ranks on the given day of each season, as ``sel_rank``.

    There is no fallback to earlier rankings: if the system skipped the day, the season has no rows.
    The days are literals, so the filter is pushed down to the scan.
    """
    day_filter = F.lit(False)
    for season, day in day_by_season.items():
        day_filter |= F.expr(f"season = {season} AND ranking_day_num = {day}")
    return (
        filter_by_system(rankings, system)
        .filter(day_filter)
        .groupBy(*TEAM_SEASON)
        .agg(
            F.max("ranking_day_num").alias("ranking_day_num"),
            F.max("ordinal_rank").cast("bigint").alias("sel_rank"),
        )
    )


def get_top_ranked_teams(snapshot: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` teams per season, numbered in ``place``. Ties go to the lower ID."""
    ranked = snapshot.filter("sel_rank IS NOT NULL")
    return top_n_per_group(ranked, ["season"], ["sel_rank", "team_id"], n, "place")


def build_rank_periods(rankings: DataFrame, system: str) -> DataFrame:
    """Build validity intervals ``[rank_day, next_rank_day)`` for one system's team ranks.

    Rows are deduplicated first, so each window partition has at most one row per day.
    """
    team_window = Window.partitionBy(*TEAM_SEASON).orderBy("rank_day")
    return (
        filter_by_system(rankings, system)
        .filter("ordinal_rank IS NOT NULL")
        .groupBy(*TEAM_SEASON, F.col("ranking_day_num").alias("rank_day"))
        .agg(F.max("ordinal_rank").alias("rank"))
        .withColumn("next_rank_day", F.lead("rank_day").over(team_window))
    )


def with_ranks_at_game_time(games: DataFrame, rank_periods: DataFrame) -> DataFrame:
    """Add each team's rank as of game day, and the day that rank was published."""
    for side in ("w", "l"):
        side_ranks = rank_periods.withColumnsRenamed(
            {"rank": f"{side}_rank", "rank_day": f"{side}_rank_day"}
        )
        as_of_condition = F.expr(
            f"{side}_rank_day <= day_num AND (day_num < next_rank_day OR next_rank_day IS NULL)"
        )
        join_keys = team_join_keys(f"{side}_team_id")
        games = lookup_join(
            games, side_ranks, join_keys, condition=as_of_condition
        ).drop("next_rank_day")
    return games


def find_upsets(games: DataFrame, rank_periods: DataFrame) -> DataFrame:
    """Return the distinct games between two ranked teams that the worse-ranked team won."""
    return (
        with_ranks_at_game_time(
            games.select(*GAME_RESULT_COLUMNS).distinct(), rank_periods
        )
        .filter("w_rank > l_rank")
        .selectExpr(
            *GAME_RESULT_COLUMNS,
            "w_rank",
            "l_rank",
            "bigint(w_rank) - l_rank AS rank_gap",
        )
    )
