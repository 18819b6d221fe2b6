"""Tests for pipeline runs that persist their stages, from input files to the final dataset."""

import csv
import json
import logging
from pathlib import Path

import pytest

from hoopframe import League, Settings
from hoopframe.cli import main
from hoopframe.operators.features import to_long_form
from hoopframe.plans import dataset_sql, stages, stages_sql
from hoopframe.plans.runs import CONCATENATED_TABLE, StagedRun
from hoopframe.plans.workflow import STAGES
from hoopframe.sources.csv_files import INPUT_FILES
from hoopframe.sources.league import read_table
from hoopframe.sources.scratch import get_checkpoint_dir
from hoopframe.sources.season_table import SeasonTable
from tests.compare import assert_matches_sql, get_data_file_mtimes


def get_stage_file_mtimes(output_dir, season):
    mtimes = get_data_file_mtimes(output_dir, season)
    return {
        path: mtime
        for path, mtime in mtimes.items()
        if CONCATENATED_TABLE not in path.parts
    }


def read_csv_rows(csv_dir):
    with sorted(csv_dir.glob("part-*"))[0].open(
        newline="", encoding="utf-8"
    ) as csv_file:
        return list(csv.reader(csv_file))


def test_rerun_overwrites_all_stages_for_target_season_only(
    spark, odd_dir, tmp_path, reports
):
    league = League.read(spark, odd_dir)
    run = StagedRun(spark, str(tmp_path), "csv")
    run.save(league, Settings(cutoff_day=100))
    assert run.read("elo_rank", 2018).count() > 0
    mtimes_2015 = get_stage_file_mtimes(tmp_path, 2015)
    mtimes_2018 = get_stage_file_mtimes(tmp_path, 2018)
    assert {path.parts[-3] for path in mtimes_2018} == set(STAGES)

    run.rerun_season(league, 2018, cutoff_day=134)
    assert get_stage_file_mtimes(tmp_path, 2015) == mtimes_2015
    assert not get_stage_file_mtimes(tmp_path, 2018).keys() & mtimes_2018.keys()
    assert (
        run.read("elo_rank", 2018).count() == 0
    )  # This ranking system has no rows for the later snapshot day
    expected_sql = f"SELECT * FROM ({stages_sql.SEASON_AVERAGES}) WHERE season = 2018"
    assert_matches_sql(run.read("team_averages", 2018), expected_sql, odd_dir)
    assert all(
        any("name" in column for column in run.read(stage).columns) for stage in STAGES
    )
    assert run.is_complete(2018) and not run.is_complete(2015)
    assert reports.text.count("Sample of the features of 2018") == 5


def test_overwriting_stages_invalidates_completion_markers(spark, odd_dir, tmp_path):
    league = League.read(spark, odd_dir)
    run = StagedRun(spark, str(tmp_path))
    run.save(league)
    run.save(league.only([2015, 2016]))
    assert run.is_complete(2015) and run.is_complete(2016) and not run.is_complete(2014)
    stages.pre_tourney_games(
        spark, odd_dir, Settings((2015,), cutoff_day=9), str(tmp_path)
    )
    assert run.is_complete(2016) and not run.is_complete(2015)
    features_df = to_long_form(run.resume(league, seasons_per_step=9), "feature_value")
    assert_matches_sql(features_df, dataset_sql.SEASON_FEATURES, odd_dir)


def test_interrupted_run_resumes_without_recomputing_completed_seasons(
    spark, odd_dir, tmp_path, monkeypatch
):
    league = League.read(spark, odd_dir)
    run = StagedRun(spark, str(tmp_path))
    original_write_seasons = SeasonTable.write_seasons

    def fail_after_partial_2016_write(self, df, seasons):
        if 2016 in seasons and self.path.endswith("features_season"):
            original_write_seasons(self, df.filter("team_id < 25"), seasons)
            raise InterruptedError
        return original_write_seasons(self, df, seasons)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SeasonTable, "write_seasons", fail_after_partial_2016_write)
        run.resume(league, seasons_per_step=3)
    assert run.is_complete(2015) and not run.is_complete(2016)
    mtimes_2015 = get_stage_file_mtimes(tmp_path, 2015)

    features_df = to_long_form(run.resume(league), "feature_value")
    assert_matches_sql(features_df, dataset_sql.SEASON_FEATURES, odd_dir)
    mtimes_2016 = get_stage_file_mtimes(tmp_path, 2016)

    features_df = to_long_form(run.resume(league), "feature_value")
    assert_matches_sql(features_df, dataset_sql.SEASON_FEATURES, odd_dir)
    assert (
        get_stage_file_mtimes(tmp_path, 2015),
        get_stage_file_mtimes(tmp_path, 2016),
    ) == (mtimes_2015, mtimes_2016)


@pytest.mark.parametrize(
    ("job", "line"),
    [
        (
            stages.tourney_field,
            "Tournament teams per season: {2014: 10, 2015: 10, 2016: 12,",
        ),
        (stages.pre_tourney_games, "Games kept per season: {2014: "),
        (stages.seed_numbers, "Seed codes without usable digits: 12"),
    ],
)
def test_stage_job_logs_summary_and_cleans_up_intermediate_tables(
    spark, odd_dir, reports, job, line
):
    existing_dirs = set(Path(get_checkpoint_dir(spark)).glob("hoopframe-*"))
    assert job(spark, odd_dir).count() > 0
    (output_dir,) = (
        set(Path(get_checkpoint_dir(spark)).glob("hoopframe-*")) - existing_dirs
    )
    assert line in reports.text and f"writing to {output_dir}" in reports.text


def test_single_season_stage_job_preserves_other_partitions(spark, odd_dir, tmp_path):
    stages.tourney_field(spark, odd_dir, output_dir=str(tmp_path))
    mtimes_2014 = get_data_file_mtimes(tmp_path, 2014)
    tourney_teams_df = stages.tourney_field(
        spark, odd_dir, Settings(seasons=(2015,)), str(tmp_path)
    )
    assert {row.season for row in tourney_teams_df.collect()} == {2015}
    assert get_data_file_mtimes(tmp_path, 2014) == mtimes_2014


def test_cli_runs_job_with_given_settings(spark, odd_dir, tmp_path):
    path_args = ["--data", odd_dir, "--output", str(tmp_path)]
    main(
        ["run", "top_ranked_teams", *path_args, "--seasons", "2015", "--top-teams", "2"]
    )
    result_df = spark.read.parquet(str(tmp_path / "results" / "top_ranked_teams"))
    assert sorted(result_df.select("season", "place").collect()) == [
        (2015, 1),
        (2015, 2),
    ]


def test_cli_reports_missing_file_in_one_line(spark, tmp_path):
    with pytest.raises(SystemExit, match=f"hoopframe: .* {INPUT_FILES['games']}$"):
        main(["build", "--input", str(tmp_path), "--output", str(tmp_path)])
