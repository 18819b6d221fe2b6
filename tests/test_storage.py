"""Tests for season-partitioned tables and the shared scratch directory for intermediate results."""

import gzip
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from hoopframe.session import run_concurrently
from hoopframe.sources.change_log import ChangeLog
from hoopframe.sources.csv_files import load_csv, write_csv
from hoopframe.sources.scratch import (
    LoopState,
    materialize,
    scratch_scope,
    get_checkpoint_dir,
    create_small_dataframe,
    stores_result,
)
from hoopframe.sources.season_table import SeasonTable
from tests.compare import get_data_file_mtimes

SCHEMA = "name string, season int, value double"
ROWS = [
    ("two\nlines", 2015, 0.1),
    ("", 2015, None),
    (None, 2016, 1e-300),
    (" x ", 2017, 2.0),
]


def read_sorted_rows(table, seasons=None):
    return sorted(map(tuple, table.read(seasons).collect()), key=repr)


@pytest.fixture(params=["parquet", "csv"])
def table(spark, tmp_path, request):
    season_table = SeasonTable(spark, str(tmp_path), "table", request.param)
    season_table.write(create_small_dataframe(spark, ROWS, SCHEMA))
    return season_table


def test_round_trip_preserves_rows_and_schema(spark, table):
    assert read_sorted_rows(table) == sorted(ROWS, key=repr)
    assert read_sorted_rows(table, [2016]) == [ROWS[2]]
    assert table.read().schema == create_small_dataframe(spark, [], SCHEMA).schema


def test_write_overwrites_entire_table(spark, table):
    table.write(create_small_dataframe(spark, ROWS[:1], SCHEMA))
    assert read_sorted_rows(table) == ROWS[:1]


def test_write_seasons_overwrites_only_selected_partitions(spark, table, tmp_path):
    mtimes_before = get_data_file_mtimes(tmp_path, 2017)
    new_df = create_small_dataframe(
        spark, [("new", 2015, 5.0), ("ignored", 2017, 0.0)], SCHEMA
    )
    table.write_seasons(new_df, [2015, 2016, 2030])
    assert read_sorted_rows(table) == [ROWS[3], ("new", 2015, 5.0)]
    assert get_data_file_mtimes(tmp_path, 2017) == mtimes_before


def test_update_seasons_recovers_from_interrupted_overwrite(spark, table, monkeypatch):
    write_seasons = SeasonTable.write_seasons

    def truncate_and_fail(self, df, seasons):
        write_seasons(self, df.limit(0), seasons)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SeasonTable, "write_seasons", truncate_and_fail)
        table.update_seasons(
            lambda df: df.withColumn("value", F.col("value") + 1), [2017]
        )
    table.update_seasons(lambda df: df.withColumn("value", F.col("value") * 10), [2017])
    assert read_sorted_rows(table, [2017]) == [(" x ", 2017, 30.0)]


def test_write_seasons_rejects_mismatched_file_format(spark, table, tmp_path):
    other_format = {"csv": "parquet", "parquet": "csv"}[table.file_format]
    reopened_table = SeasonTable(spark, str(tmp_path), "table", other_format)
    with pytest.raises(ValueError, match=f"is stored as {table.file_format}"):
        reopened_table.write_seasons(
            create_small_dataframe(spark, ROWS, SCHEMA), [2015]
        )
    assert read_sorted_rows(reopened_table) == sorted(ROWS, key=repr)


def test_write_does_not_overwrite_unmanaged_directory(spark, tmp_path):
    (tmp_path / "seeds").mkdir()
    (tmp_path / "seeds" / "notes.txt").write_text("keep")
    df = create_small_dataframe(spark, ROWS, SCHEMA)
    with pytest.raises(FileExistsError):
        SeasonTable(spark, str(tmp_path), "seeds").write(df)
    with pytest.raises(FileExistsError):
        write_csv(df, str(tmp_path), "seeds")
    assert (tmp_path / "seeds" / "notes.txt").read_text() == "keep"


def test_read_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nothing"):
        SeasonTable(spark, str(tmp_path), "nothing").read()


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_loop_state_retains_only_latest_iteration(spark):
    state = LoopState(spark)
    first_df = state.advance(spark.range(3))
    second_df = state.advance(first_df.selectExpr("id + 1 AS id"))
    assert sorted(second_df.collect()) == [(1,), (2,), (3,)]
    with pytest.raises(Exception, match="not exist"):
        first_df.collect()


def test_scratch_scope_deletes_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_df = materialize(unscoped_df)
    assert unscoped_df.count() == 3
    with pytest.raises(Exception, match="not exist"):
        scoped_df.collect()


def test_stores_result_cleans_up_intermediate_tables(spark):
    @stores_result
    def union_ranges():
        left_df, right_df = run_concurrently(
            spark, materialize, [spark.range(2), spark.range(2)]
        )
        return left_df.union(right_df)

    dirs_before = set(Path(get_checkpoint_dir(spark)).glob("hoopframe-scratch-*"))
    assert union_ranges().count() == 4
    assert (
        len(
            set(Path(get_checkpoint_dir(spark)).glob("hoopframe-scratch-*"))
            - dirs_before
        )
        == 1
    )


def test_change_log_compacts_parts_and_deduplicates_batches(spark, tmp_path):
    def open_log():
        return ChangeLog(
            spark, str(tmp_path), "log", lambda df: df.agg(F.sum("id").alias("id")), 2
        )

    previous_run_log, log = open_log(), open_log()
    previous_run_log.declare(spark.range(0).schema)
    assert log.read().collect() == [(None,)]
    previous_run_log.append(spark.range(100, 101), 0)
    for batch_id in (0, 1, 2, 2, 3, 4, 4, 5):
        log.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert open_log().read().collect() == [(115,)]
    assert sorted(int(part.name[:12]) for part in tmp_path.glob("log/0*")) == [
        0,
        2,
        3,
        4,
        5,
    ]
    with pytest.raises(ValueError, match="holds batch 5"):
        log.append(spark.range(1), 0)


def test_csv_tables_are_gzipped_with_header(spark, tmp_path):
    df = spark.range(0, 5000, 1, 1).selectExpr(
        "2015 AS season", "id", "(id div 30) / 7D AS mean"
    )
    SeasonTable(spark, str(tmp_path), "table", "csv").write(df)
    (part_file,) = get_data_file_mtimes(tmp_path, 2015)
    csv_bytes = gzip.decompress(part_file.read_bytes())
    assert csv_bytes.startswith(b"id,mean\n0,0.0\n") and csv_bytes.count(b"\n") == 5001
    assert part_file.stat().st_size < len(csv_bytes) / 4


def test_gzipped_and_plain_csv_exports_load_same_rows(spark, tmp_path):
    df = create_small_dataframe(spark, ROWS, SCHEMA)
    write_csv(df, str(tmp_path), "plain")
    write_csv(df, str(tmp_path), "packed", gzip=True)
    assert {part_file.suffix for part_file in tmp_path.glob("packed/part-*")} == {".gz"}
    plain_df, gzip_df = (
        load_csv(spark, str(tmp_path / n), df.schema) for n in ("plain", "packed")
    )
    assert gzip_df.count() == len(ROWS) and set(gzip_df.collect()) == set(
        plain_df.collect()
    )


@pytest.mark.parametrize(("open_files", "sorts"), [(None, False), ("0", True)])
def test_partitioned_write_skips_sort_unless_configured(
    spark, tmp_path, open_files, sorts
):
    session = spark.newSession()
    if open_files:
        session.conf.set("spark.sql.maxConcurrentOutputFileWriters", open_files)
    select_sql = "SELECT id, int(id % 3) AS season FROM range(9)"
    season_table = SeasonTable(session, str(tmp_path), "table")
    assert season_table.write(session.sql(select_sql)).count() == 9
    session.catalog.createTable("by_season", season_table.path)
    plan = session.sql(f"EXPLAIN INSERT INTO by_season {select_sql}").first().plan
    session.sql("DROP TABLE by_season")
    assert "WriteFiles" in plan and ("Sort [" in plan) == sorts


def test_exports_and_loaded_tables_are_compressed(spark, tmp_path):
    df = spark.range(0, 20_000, 1, 1).selectExpr(
        "id", "pmod(hash(id), 90) / 7D AS rate"
    )
    write_csv(df, str(tmp_path), "packed", gzip=True)
    (part_file,) = tmp_path.glob("packed/part-*")
    gzip_level_1_bytes = gzip.compress(gzip.decompress(part_file.read_bytes()), 1)
    assert part_file.stat().st_size < 0.95 * len(gzip_level_1_bytes)
    loaded_df = load_csv(spark, str(tmp_path / "packed"), df.schema)
    assert all(path.endswith(".zstd.parquet") for path in loaded_df.inputFiles())
    assert sorted(loaded_df.collect()) == df.collect()
