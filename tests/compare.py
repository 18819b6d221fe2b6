"""Helpers for comparing tables regardless of row order, with a floating-point tolerance."""

from collections.abc import Callable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from hoopframe.session import run_concurrently
from hoopframe.sources.schemas import ALL_TABLE_SCHEMAS

TOLERANCE = 1e-9


def run_sql(sql: str, data_dir: Path | str) -> pa.Table:
    """Run SQL in DuckDB, with a view for each table in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in ALL_TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(sql))


def assert_matches_sql(result: DataFrame, sql: str, data_dir: Path | str) -> None:
    assert_same_table(result.toArrow(), run_sql(sql, data_dir))


def assert_job_matches_sql(
    spark: SparkSession, job: Callable, sql: str, data_dirs: list
) -> None:
    """Assert that a job matches its reference SQL, checking multiple datasets concurrently."""
    run_concurrently(
        spark,
        lambda data_dir: assert_matches_sql(job(spark, data_dir), sql, data_dir),
        data_dirs,
    )


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_table(actual.toArrow(), expected.toArrow())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns, types and rows, ignoring row order."""
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        _assert_same_values(name, actual[name], expected[name])


def by_key(df: DataFrame, *key: str) -> dict:
    """Collect rows into a dict by unique key: a scalar for one column, otherwise a tuple."""
    rows = df.collect()
    rows_by_key = {
        row[key[0]] if len(key) == 1 else tuple(row[k] for k in key): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def get_data_file_mtimes(output_dir: Path, season: int) -> dict[Path, int]:
    """Return the modification time of each data file in a season's partitions."""
    mtimes = {
        path: path.stat().st_mtime_ns
        for path in output_dir.glob(f"*/season={season}/part-*")
    }
    assert mtimes
    return mtimes


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            f.name,
            f"list of {f.type.value_type}" if pa.types.is_list(f.type) else str(f.type),
        )
        for f in table.schema
    ]


def _sort_table(table: pa.Table) -> pa.Table:
    exact_columns, rounded_columns = {}, {}
    for field in table.schema:
        if pa.types.is_floating(field.type):
            rounded_columns[field.name] = pc.round(table[field.name], 6)
        elif not pa.types.is_list(field.type):
            exact_columns[field.name] = table[field.name]
    sort_keys = pa.table({**exact_columns, **rounded_columns})
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def _assert_same_values(
    name: str, actual: pa.ChunkedArray, expected: pa.ChunkedArray
) -> None:
    assert actual.is_null().equals(expected.is_null()), f"nulls differ in {name}"
    if pa.types.is_list(actual.type):
        _assert_same_values(
            name, pc.list_value_length(actual), pc.list_value_length(expected)
        )
        _assert_same_values(name, pc.list_flatten(actual), pc.list_flatten(expected))
    elif pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual.drop_null().to_numpy(),
            expected.drop_null().to_numpy(),
            rtol=1e-12,
            atol=TOLERANCE,
            equal_nan=False,
            err_msg=name,
        )
    else:
        assert actual.equals(expected), f"values differ in {name}"
