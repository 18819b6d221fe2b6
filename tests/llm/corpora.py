"""Builders for small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from hoopframe.sources.scratch import create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names the operators use internally, which may collide with extra input columns.
CONFLICTING_COLUMN_NAMES = (
    "id doc key _key _word length size root group weight copies checksum data start bucket spans"
    " kept score place probability height bin"
).split()


def generate_text(
    n_words: int, seed: int, syllables: str = "ka ro mi tu sen da lo vi pe gor"
) -> str:
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        f"'extra' AS `{name}`"
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    ]
    return df.selectExpr("*", *extra_columns)


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], n_partitions: int = 3
) -> DataFrame:
    """Build documents from tuples of leading column values, adding columns with conflicting names."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    df = create_small_dataframe(spark, padded_rows, DOCUMENTS_SCHEMA)
    return with_conflicting_columns(df).repartition(n_partitions)


def save_table(df: DataFrame, output_dir: Path, table_name: str) -> str:
    pq.write_table(df.toArrow(), output_dir / f"{table_name}.parquet")
    return str(output_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def run_sql(sql: str, data_dir: str, table_name: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{Path(data_dir, table_name)}.parquet'"
        )
        return pa.table(connection.sql(sql))


def find_min_reachable_ids(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the minimum ID in its connected component."""
    components = {node: {node} for node in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
