"""Tests for the tables written by the game validation and correction jobs."""

import random
import re
from collections import defaultdict

from hoopframe.operators import consolidation, quality
from hoopframe.operators.quality import union_tables
from hoopframe.plans import intake, intake_sql
from hoopframe.sources.game_files import GAME_COLUMNS
from hoopframe.sources.league import read_table
from hoopframe.sources.season_table import SeasonTable
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    by_key,
    get_data_file_mtimes,
)
from tests.leagues import make_dataframe, game, update, write_league


def test_every_game_is_saved_once_as_clean_or_quarantined(spark, odd_dir, tmp_path):
    intake.validate_box_scores(spark, odd_dir, output_dir=str(tmp_path))
    clean_df = SeasonTable(spark, str(tmp_path), intake.CLEAN_GAMES_TABLE).read()
    quarantined_df = SeasonTable(
        spark, str(tmp_path), intake.QUARANTINED_GAMES_TABLE
    ).read()
    input_tables = {
        name: read_table(spark, odd_dir, name) for name in ("games", "tourney_results")
    }
    assert_same_rows(
        clean_df.union(quarantined_df.drop("broken_rules")), union_tables(input_tables)
    )
    assert quarantined_df.filter("size(broken_rules) > 1").count() > 0


def test_merge_is_idempotent_and_skips_unaffected_partitions(spark, odd_dir, tmp_path):
    intake.merge_game_updates(spark, odd_dir, output_dir=str(tmp_path))
    mtimes_before = get_data_file_mtimes(tmp_path, 2014)
    merged_df = intake.merge_game_updates(spark, odd_dir, output_dir=str(tmp_path))
    assert_matches_sql(merged_df, intake_sql.MERGED_GAMES, odd_dir)
    assert get_data_file_mtimes(tmp_path, 2014) == mtimes_before


def test_refresh_updates_opponents_and_removes_teams_without_games(spark, tmp_path):
    data_dir = write_league(
        tmp_path / "league",
        games=[game(1, 1, 2), game(2, 3, 2), game(1, 1, 2, 2016), game(1, 1, 2, 2017)],
        game_updates=[
            update(1, 0, game(1, 1, 2, w_score=90)),
            update(2, 0, game(1, 2, 1, 2016), void=True),
        ],
    )
    comparison_df = intake.refresh_adjusted_stats(
        spark, data_dir, output_dir=str(tmp_path)
    )
    rows = by_key(comparison_df, "season", "team_id")
    assert (rows[2015, 3].old_scored_diff, rows[2015, 3].new_scored_diff) == (0, -10)
    assert (rows[2016, 1].old_games, rows[2016, 1].new_games) == (1, 0)
    saved_df = SeasonTable(spark, str(tmp_path), intake.ADJUSTED_SCORING_TABLE).read()
    assert {row.season for row in saved_df.collect()} == {2015, 2017}
    assert max(get_data_file_mtimes(tmp_path, 2017).values()) < min(
        get_data_file_mtimes(tmp_path, 2015).values()
    )

    mtimes_before = get_data_file_mtimes(tmp_path, 2017)
    rerun_df = intake.refresh_adjusted_stats(spark, data_dir, output_dir=str(tmp_path))
    assert by_key(rerun_df, "season", "team_id")[2015, 3].new_scored_diff == -10
    assert get_data_file_mtimes(tmp_path, 2017) == mtimes_before


def test_consolidation_selects_canonical_version_and_excludes_others(spark, tmp_path):
    rng = random.Random(4)

    def make_random_game():
        """Return a random game that passes validation if and only if its venue is H or A."""
        teams = rng.sample([1, 2, 3], 2)
        return game(
            rng.randrange(15), *teams, w_loc=rng.choice(["H", "A", "X", None]), l_ftm=3
        )

    def to_tuple(row):
        return tuple(row[name] for name in GAME_COLUMNS)

    stored_games, file_games = (
        [make_random_game() for _ in range(60)] for _ in range(2)
    )
    updates = [
        update(n, rng.randrange(2), make_random_game(), void=rng.random() < 0.3)
        for n in range(25)
    ]
    lines = [
        ",".join("" if v is None else str(v) for v in to_tuple(row))
        for row in file_games
    ]
    csv_text = "\n".join([",".join(GAME_COLUMNS), *lines, "made-up,broken line"])
    tables = {
        "games": stored_games,
        "game_updates": updates + updates[:5],
        "game_files": [(1, "a", csv_text)],
    }
    data_dir = write_league(tmp_path / "league", **tables)
    output_dir = str(tmp_path / "out")

    records_by_game = defaultdict(list)
    for source, rows in {**tables, "game_files": file_games}.items():
        for row in rows:
            records_by_game[row["day_num"], row["w_team_id"] + row["l_team_id"]].append(
                (source, row)
            )

    def precedence_key(source, row):
        if source == "game_updates":
            return 0, -row["issued_at"].minute, -row["update_id"]
        is_clean = row["w_loc"] in ("H", "A")
        return (
            1,
            not is_clean,
            source != "games",
            [(v is None, v) for v in to_tuple(row)],
        )

    expected = []
    excluded_counts = {"overruled": 0, "withdrawn": 0}
    for records in records_by_game.values():
        source, row = min(records, key=lambda entry: precedence_key(*entry))
        versions = {
            (to_tuple(record), record.get("is_void", False)) for _, record in records
        }
        if row.get("is_void"):
            excluded_counts["withdrawn"] += len(versions)
        else:
            excluded_counts["overruled"] += len(versions) - 1
            counts = (len(records), sum(not is_void for _, is_void in versions))
            expected.append(
                (*to_tuple(row), source, row["w_loc"] in ("H", "A"), *counts)
            )

    for _ in range(2):
        actual = intake.consolidate_game_sources(spark, data_dir, output_dir).collect()
        assert sorted(actual) == sorted(expected)
    excluded_df = SeasonTable(spark, output_dir, intake.EXCLUDED_GAMES_TABLE).read()
    assert dict(excluded_df.groupBy("reason").count().collect()) == excluded_counts
    quarantined_df = spark.read.parquet(
        f"{output_dir}/{intake.QUARANTINED_LINES_TABLE}"
    )
    assert quarantined_df.collect() == [(1, 62, "bad_width", "made-up,broken line")]
    assert read_table(spark, output_dir, "games").filter(
        "season = 2015"
    ).count() == len(expected)


def test_audit_partition_count_scales_with_row_count(spark, monkeypatch, capsys):
    monkeypatch.setattr(quality, "AUDITED_ROWS_PER_TASK", 10)
    game_rows = [game(day, 1, 2) for day in range(62)] + [game(0, 1, 2), game(1, 2, 1)]
    games_df = make_dataframe(spark, "games", game_rows)
    teams_df = make_dataframe(spark, "teams", [(1, "One")])
    audit_df = quality.audit_keys(games_df, quality.TABLE_KEYS["games"], teams_df)
    audit_df.explain()
    plan = capsys.readouterr().out
    assert re.findall(r"Exchange hashpartitioning\(season.*, (\d+)\)", plan) == ["7"]
    assert audit_df.collect() == [(64, 62, 1, 1, 64, 1)]


def test_game_versions_are_deduplicated_and_ranked_in_one_shuffle(spark, capsys):
    stored_games_df = make_dataframe(
        spark, "games", [game(1, 1, 2), game(1, 1, 2), game(2, 1, 2)]
    )
    file_games_df = make_dataframe(spark, "games", [game(1, 2, 1)])
    updates_df = make_dataframe(
        spark, "game_updates", [update(1, 0, game(2, 2, 1), void=True)]
    )
    ranked_df = consolidation.rank_versions(
        consolidation.game_versions(stored_games_df, file_games_df, updates_df)
    )
    canonical_df = consolidation.select_canonical_versions(ranked_df).select(
        "day_num", "n_reports", "n_versions"
    )
    excluded_df = consolidation.select_rejected_versions(ranked_df).select(
        "day_num", "w_team_id", "reason"
    )
    for df in (canonical_df, excluded_df):
        df.explain()
        assert capsys.readouterr().out.count("Exchange") == 1
    assert sorted(canonical_df.collect()) == [(1, 3, 2), (2, 2, 1)]
    expected_excluded = [(1, 2, "overruled"), (2, 1, "withdrawn"), (2, 2, "withdrawn")]
    assert sorted(excluded_df.collect()) == expected_excluded
