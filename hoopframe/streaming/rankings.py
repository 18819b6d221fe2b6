"""A streaming query over incoming rankings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hoopframe.operators import rankings
from hoopframe.operators.joins import lookup_join
from hoopframe.settings import DEFAULT_SETTINGS, Settings
from hoopframe.sources.league import filter_by_seasons
from hoopframe.streaming.feeds import Sink

SNAPSHOT_TABLE = "ranking_snapshot"


def keep_ranking_snapshot(
    lists: DataFrame, sink: Sink, settings: Settings = DEFAULT_SETTINGS
) -> StreamingQuery:
    """Maintain the selected system's ranks for each season's latest pre-tournament ranking day.

    A newer day from any system supersedes the stored ranks. Each season also has a marker row with
    a null ``team_id``, which tracks that day even if the selected system has no ranks for it.
    """
    before_cutoff = rankings.filter_published_before(
        filter_by_seasons(lists, settings.seasons), settings.cutoff_day
    )

    def select_system_ranks(df: DataFrame) -> DataFrame:
        return rankings.filter_by_system(df, settings.ranking_system).selectExpr(
            "season", "team_id", "ranking_day_num", "bigint(ordinal_rank) AS sel_rank"
        )

    change_log = sink.log(
        SNAPSHOT_TABLE, _filter_latest_day, select_system_ranks(before_cutoff).schema
    )

    def update_snapshot(batch_df: DataFrame, batch_id: int) -> None:
        snapshot_days = rankings.get_snapshot_days(batch_df, settings.cutoff_day)
        latest_ranks = lookup_join(
            select_system_ranks(batch_df),
            snapshot_days,
            rankings.SEASON_DAY_KEY,
            "left_semi",
        )
        change_log.append(
            latest_ranks.unionByName(snapshot_days, allowMissingColumns=True), batch_id
        )

    return sink.for_each_batch(before_cutoff, SNAPSHOT_TABLE, update_snapshot)


def read_ranking_snapshot(sink: Sink) -> DataFrame:
    """Read the current snapshot, with one row per season and ranked team."""
    return (
        sink.log(SNAPSHOT_TABLE, _filter_latest_day)
        .read()
        .filter("team_id IS NOT NULL")
    )


def _filter_latest_day(ranks: DataFrame) -> DataFrame:
    latest_days = ranks.groupBy("season").agg(
        F.max("ranking_day_num").alias("ranking_day_num")
    )
    return lookup_join(
        ranks, latest_days, rankings.SEASON_DAY_KEY, "left_semi"
    ).distinct()
