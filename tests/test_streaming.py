"""Tests that streaming results match batch results despite out-of-order data and restarts."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hoopframe.cli import main
from hoopframe.operators.rankings import GAME_RESULT_COLUMNS, build_rank_periods
from hoopframe.plans import intake_sql, rankings_sql, stages_sql
from hoopframe.sources.league import read_table
from hoopframe.sources.scratch import materialize
from hoopframe.streaming import games, rankings, updates
from hoopframe.streaming.feeds import Sink, read_feed
from tests.compare import assert_matches_sql
from tests.leagues import (
    make_arrow_table,
    make_dataframe,
    game,
    make_edge_case_tables,
    update,
)


class StoppingSink(Sink):
    """Sink that fails the query after processing a micro-batch but before Spark commits it."""

    def for_each_batch(self, df, name, process_batch):
        def process_and_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise InterruptedError

        return super().for_each_batch(df, name, process_and_fail)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def write_to_inbox(inbox, table_name, rows):
    """Write a file to the inbox atomically so a running query never reads a partial file."""
    pq.write_table(make_arrow_table(table_name, rows), inbox / "_arriving")
    (inbox / "_arriving").rename(inbox / f"{len(list(inbox.iterdir()))}.parquet")


@pytest.fixture
def replay(spark, inbox, tmp_path):
    """Return a function that streams input batches and replays the last one after a failure."""

    def run(start_query, table_name, batches=None):
        rows = make_edge_case_tables()[table_name]
        *earlier_batches, last_batch = batches or (
            rows[: len(rows) // 2],
            rows[len(rows) // 2 :],
        )
        stream_df = read_feed(spark, str(inbox), table_name)
        sink = Sink(spark, str(tmp_path))
        for batch in earlier_batches:
            write_to_inbox(inbox, table_name, batch)
            start_query(stream_df, sink).awaitTermination()
        write_to_inbox(inbox, table_name, last_batch)
        with pytest.raises(StreamingQueryException):
            start_query(stream_df, StoppingSink(spark, sink.folder)).awaitTermination()
        start_query(stream_df, sink).awaitTermination()
        return sink

    return run


def test_game_metrics_are_appended_exactly_once_across_restarts(
    spark, odd_dir, inbox, tmp_path
):
    rows = make_edge_case_tables()["games"]
    path_args = ["--inbox", str(inbox), "--output", str(tmp_path)]
    for batches in ([rows[:100], rows[100:300]], [rows[300:]], []):
        for batch in batches:
            write_to_inbox(inbox, "games", batch)
        main(["stream", "game_metrics", *path_args, "--files-per-batch", "1"])
    table = Sink(spark, str(tmp_path)).table(games.METRICS_TABLE)
    assert_matches_sql(table.read(), stages_sql.GAME_METRICS, odd_dir)


def test_stream_with_trigger_interval_ingests_new_files(spark, inbox, tmp_path):
    sink = Sink(spark, str(tmp_path), interval="100 milliseconds")
    query = games.append_game_metrics(read_feed(spark, str(inbox), "games"), sink)
    try:
        for day in (1, 2):
            write_to_inbox(inbox, "games", [game(day, 1, 2)])
            query.processAllAvailable()
            assert sink.table(games.METRICS_TABLE).read().count() == 2 * day
    finally:
        query.stop()


def test_season_averages(replay, odd_dir):
    averages_df = games.read_season_averages(
        replay(games.keep_season_averages, "games")
    )
    expected = f"SELECT * EXCLUDE (team_name) FROM ({stages_sql.SEASON_AVERAGES})"
    assert_matches_sql(averages_df.drop("n_games"), expected, odd_dir)


def test_win_rates(replay, odd_dir):
    rates_df = games.read_win_rates(replay(games.keep_win_rates, "games"))
    expected = f"SELECT * EXCLUDE (team_name, vs_top_win_rate) FROM ({stages_sql.WIN_PERCENTAGES})"
    assert_matches_sql(rates_df.drop("n_games"), expected, odd_dir)
    games_before_cutoff = [
        row for row in make_edge_case_tables()["games"] if row["day_num"] < 134
    ]
    assert sum(row.n_games for row in rates_df.collect()) == 2 * len(
        games_before_cutoff
    )


def test_weekly_scoring_includes_late_arriving_games(replay):
    on_time_games = [game(140, 1, 2, w_loc="N", w_fga=None), game(6, 1, 2)]
    late_games = [
        game(0, 1, 2, w_loc="A", w_score=90, l_to=22),
        game(-1, 1, 2, w_score=None),
    ]
    sink = replay(games.keep_weekly_scoring, "games", [on_time_games, late_games])
    assert sorted(games.read_weekly_scoring(sink).collect()) == [
        (2015, -1, 1, None, 70, 1),
        (2015, 0, 2, 140, 72.5, 0.5),
        (2015, 20, 1, 130, None, None),
    ]


def test_upset_alerts_are_emitted_exactly_once(spark, replay, odd_dir):
    rankings_df = read_table(spark, odd_dir, "rankings")
    sink = replay(
        lambda df, target: games.append_upset_alerts(df, rankings_df, target), "games"
    )
    expected = f"""
    SELECT DISTINCT * EXCLUDE (w_rank_day, l_rank_day), w_rank::BIGINT - l_rank AS rank_gap
    FROM ({rankings_sql.RANK_AT_GAME_TIME}) WHERE w_rank > l_rank
    """
    assert_matches_sql(sink.table(games.ALERTS_TABLE).read(), expected, odd_dir)


def test_ranking_snapshot(replay, odd_dir):
    snapshot_df = rankings.read_ranking_snapshot(
        replay(rankings.keep_ranking_snapshot, "rankings")
    )
    expected = f"SELECT * EXCLUDE (team_name) FROM ({stages_sql.RANKING_SNAPSHOT})"
    assert_matches_sql(snapshot_df, expected, odd_dir)


def test_late_rankings_do_not_restore_superseded_snapshot(replay):
    batches = [
        [(2015, 120, "SEL", 1, 5)],
        [(2015, 133, "POM", 1, 9)],
        [(2015, 128, "SEL", 1, 4)],
    ]
    sink = replay(rankings.keep_ranking_snapshot, "rankings", batches)
    assert rankings.read_ranking_snapshot(sink).count() == 0


def test_game_updates(spark, replay, odd_dir):
    base_df = read_table(spark, odd_dir, "games")
    sink = replay(
        lambda df, target: updates.apply_game_updates(df, base_df, target),
        "game_updates",
    )
    assert_matches_sql(
        updates.read_updated_games(sink), intake_sql.UPDATED_GAMES, odd_dir
    )


def test_stale_updates_do_not_overwrite_newer_rows_or_undo_deletes(spark, replay):
    base_df = make_dataframe(
        spark, "games", [game(1, 1, 2), game(2, 1, 2), game(2, 1, 2)]
    )
    newer_updates = [
        update(1, 9, game(1, 2, 1), void=True),
        update(5, 9, game(2, 2, 1)),
    ]
    stale_updates = [update(7, 8, game(1, 1, 2)), update(4, 9, game(2, 1, 2))]

    def start_query(stream_df, sink):
        return updates.apply_game_updates(stream_df, base_df, sink)

    sink = replay(start_query, "game_updates", [newer_updates, stale_updates])
    current_df = updates.read_updated_games(sink).select(
        "day_num", "w_team_id", "update_id"
    )
    assert current_df.collect() == [(2, 2, 5)]


def test_single_row_batch_appends_one_row_without_rewriting_files(
    spark, inbox, tmp_path
):
    def get_file_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in (tmp_path / "out").glob("*/*/part-*")
        }

    base_df = make_dataframe(spark, "games", [game(day, 1, 2) for day in range(50)])
    df = read_feed(spark, str(inbox), "game_updates")
    sink = Sink(spark, str(tmp_path / "out"))
    for update_id in (1, 2):
        before = get_file_mtimes()
        write_to_inbox(
            inbox, "game_updates", [update(update_id, 0, game(update_id, 2, 1))]
        )
        updates.apply_game_updates(df, base_df, sink).awaitTermination()
    assert before and before.items() < get_file_mtimes().items()
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in get_file_mtimes().keys() - before
        )
        == 1
    )


def test_alerts_use_partition_pruning_and_predicate_pushdown(
    spark, odd_dir, configure, capsys
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    periods_df = materialize(
        build_rank_periods(read_table(spark, odd_dir, "rankings"), "SEL"), "season"
    )
    alerts_df = materialize(
        read_table(spark, odd_dir, "games").select(*GAME_RESULT_COLUMNS), "season"
    )
    games.find_new_alerts(
        make_dataframe(spark, "games", [game(77, 20, 21)]), periods_df, alerts_df
    ).explain()
    scans = [
        line for line in capsys.readouterr().out.splitlines() if "FileScan" in line
    ]
    assert len(scans) == 3
    for scan in scans:
        assert " = 2015)" in scan.partition("PartitionFilters")[2]
        assert "EqualTo(day_num,77)" in scan or "LessThanOrEqual(rank_day,77)" in scan
