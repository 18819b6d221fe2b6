"""Streaming queries over incoming games."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hoopframe.columns import AVERAGED_STATS, GAME_METRICS, TEAM_GAME, TEAM_SEASON
from hoopframe.functions.basketball import possessions, week_number
from hoopframe.functions.numeric import means, sums
from hoopframe.operators import form, rankings
from hoopframe.operators.games import filter_before_day, to_team_games, with_metrics
from hoopframe.settings import DEFAULT_SETTINGS, Settings
from hoopframe.sources.league import filter_by_seasons
from hoopframe.sources.scratch import materialize
from hoopframe.streaming.feeds import Sink

METRICS_TABLE = "game_metrics"
AVERAGES_TABLE = "season_averages"
WIN_RATES_TABLE = "win_rates"
WEEKLY_TABLE = "weekly_scoring"
ALERTS_TABLE = "upset_alerts"

SEASON_WEEK_KEY = ("season", "week_no")
COUNTER_COLUMNS = [
    f"{rate}_{count}" for rate in form.VENUE_SPLITS for count in ("games", "wins")
]


def append_game_metrics(
    games: DataFrame, sink: Sink, settings: Settings = DEFAULT_SETTINGS
) -> StreamingQuery:
    """Append both teams' shooting and efficiency metrics for every pre-tournament game."""
    return sink.append(
        _compute_game_metrics(games, settings).select(*TEAM_GAME, *GAME_METRICS),
        METRICS_TABLE,
    )


def keep_season_averages(
    games: DataFrame, sink: Sink, settings: Settings = DEFAULT_SETTINGS
) -> StreamingQuery:
    """Maintain each team's 41 season averages. The state is one row of sums per team and season."""
    averages = (
        _compute_game_metrics(games, settings)
        .groupBy(*TEAM_SEASON)
        .agg(F.count("*").alias("n_games"), *means(AVERAGED_STATS))
    )
    return sink.upsert(averages, AVERAGES_TABLE, TEAM_SEASON)


def read_season_averages(sink: Sink) -> DataFrame:
    """Read each team's current game count and season averages."""
    return sink.read_upserted(AVERAGES_TABLE, TEAM_SEASON)


def keep_weekly_scoring(
    games: DataFrame, sink: Sink, settings: Settings = DEFAULT_SETTINGS
) -> StreamingQuery:
    """Maintain weekly league-wide points per game, pace and home win rate."""
    w_possessions, l_possessions = (
        possessions(side, settings.free_throw_weight) for side in ("w", "l")
    )
    weekly_stats = (
        filter_by_seasons(games, settings.seasons)
        .groupBy("season", week_number("day_num").alias("week_no"))
        .agg(
            F.count("*").alias("n_games"),
            F.expr("avg(bigint(w_score) + l_score) AS mean_points"),
            F.avg((w_possessions + l_possessions) / 2).alias("mean_pace"),
            F.expr(
                "avg(CASE w_loc WHEN 'H' THEN 1 WHEN 'A' THEN 0 END) AS home_win_rate"
            ),
        )
    )
    return sink.upsert(weekly_stats, WEEKLY_TABLE, SEASON_WEEK_KEY)


def read_weekly_scoring(sink: Sink) -> DataFrame:
    """Read the current league-wide statistics for each week."""
    return sink.read_upserted(WEEKLY_TABLE, SEASON_WEEK_KEY)


def keep_win_rates(
    games: DataFrame, sink: Sink, settings: Settings = DEFAULT_SETTINGS
) -> StreamingQuery:
    """Maintain each team's win counts and most recent games for ``read_win_rates``.

    The table itself holds the state. Each batch is pre-aggregated per team, which keeps the shuffle
    small even if one team appears in every game. The partial counts are merged on read.
    """
    filtered_games = filter_before_day(
        filter_by_seasons(games, settings.seasons), settings.cutoff_day
    )
    team_games = to_team_games(filtered_games).select(*TEAM_GAME, "team_loc")
    empty_df = sink.spark.createDataFrame([], team_games.schema)
    schema = _aggregate_win_counts(empty_df, settings.recent_games).schema
    change_log = sink.log(
        WIN_RATES_TABLE, partial(_merge_win_counts, settings.recent_games), schema
    )

    def append_win_counts(batch_df: DataFrame, batch_id: int) -> None:
        change_log.append(
            _aggregate_win_counts(batch_df, settings.recent_games), batch_id
        )

    return sink.for_each_batch(team_games, WIN_RATES_TABLE, append_win_counts)


def read_win_rates(sink: Sink, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Read each team's current game count and its overall, per-venue and recent win rates."""
    rates = [
        F.expr(f"coalesce(try_divide({rate}_wins, {rate}_games), 0) AS {rate}")
        for rate in form.VENUE_SPLITS
    ]
    return (
        sink.log(WIN_RATES_TABLE, partial(_merge_win_counts, settings.recent_games))
        .read()
        .select(
            *TEAM_SEASON,
            F.col("win_rate_games").alias("n_games"),
            *rates,
            F.expr(
                "size(array_remove(latest.win, 0)) / size(latest) AS last10_win_rate"
            ),
        )
    )


def append_upset_alerts(
    games: DataFrame,
    ranking_lists: DataFrame,
    sink: Sink,
    settings: Settings = DEFAULT_SETTINGS,
) -> StreamingQuery:
    """Append one alert for each game won by the worse-ranked team.

    The alerts table is the only state. Deduplicating against it prevents repeat alerts when a
    batch is replayed or a game is reported again, however late. Each batch reads only the ranks
    and alerts for its own seasons and days.
    """
    season_rankings = filter_by_seasons(ranking_lists, settings.seasons)
    rank_periods = materialize(
        rankings.build_rank_periods(season_rankings, settings.ranking_system), "season"
    )
    game_results = filter_by_seasons(games, settings.seasons).select(
        *rankings.GAME_RESULT_COLUMNS
    )
    empty_df = sink.spark.createDataFrame([], game_results.schema)
    table = sink.table(
        ALERTS_TABLE, rankings.find_upsets(empty_df, rank_periods).schema
    )

    def append_new_alerts(batch_df: DataFrame, _batch_id: int) -> None:
        table.append(find_new_alerts(batch_df, rank_periods, table.read()))

    return sink.for_each_batch(game_results, ALERTS_TABLE, append_new_alerts)


def find_new_alerts(
    batch_df: DataFrame, rank_periods: DataFrame, existing_alerts: DataFrame
) -> DataFrame:
    """Return the upsets in a batch that are not already in ``existing_alerts``."""
    seasons, days = batch_df.agg(
        F.collect_set("season"), F.collect_set("day_num")
    ).first()
    active_periods = filter_by_seasons(rank_periods, seasons).filter(
        f"rank_day <= {max(days, default=0)}"
        f" AND (next_rank_day > {min(days, default=0)} OR next_rank_day IS NULL)"
    )
    relevant_alerts = filter_by_seasons(existing_alerts, seasons).filter(
        F.col("day_num").isin(days)
    )
    return rankings.find_upsets(batch_df, active_periods).join(
        relevant_alerts, list(rankings.GAME_RESULT_COLUMNS), "left_anti"
    )


def _compute_game_metrics(games: DataFrame, settings: Settings) -> DataFrame:
    filtered_games = filter_before_day(
        filter_by_seasons(games, settings.seasons), settings.cutoff_day
    )
    return with_metrics(to_team_games(filtered_games), settings.free_throw_weight)


def _aggregate_win_counts(team_games: DataFrame, recent_games: int) -> DataFrame:
    count_exprs = []
    for rate, condition in form.VENUE_SPLITS.items():
        count_exprs += [
            F.expr(f"count_if({condition}) AS {rate}_games"),
            F.expr(f"count_if({condition} AND win = 1) AS {rate}_wins"),
        ]
    latest_games = (
        form.latest_games(team_games, recent_games)
        .groupBy(*TEAM_SEASON)
        .agg(F.collect_list(F.struct(*form.GAME_ORDER)).alias("latest"))
    )
    return (
        team_games.groupBy(*TEAM_SEASON)
        .agg(*count_exprs)
        .join(latest_games, list(TEAM_SEASON))
    )


def _merge_win_counts(recent_games: int, tallies: DataFrame) -> DataFrame:
    latest_first = F.sort_array(F.flatten(F.collect_list("latest")), asc=False)
    return tallies.groupBy(*TEAM_SEASON).agg(
        *sums(COUNTER_COLUMNS), F.slice(latest_first, 1, recent_games).alias("latest")
    )
