"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a table truncates its lineage and lets it survive executor loss. It also gives Spark
accurate size statistics, so the table is broadcast only when it is small and shuffled otherwise.
"""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hoopframe.sources import files

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

# Small row groups limit writer buffer sizes and let multiple tasks read a file in parallel.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": str(16 << 20)}

log = logging.getLogger(__name__)

# Tables written in the innermost active scope. Only these are deleted when that scope exits.
_scope: ContextVar[dict[str, SparkSession] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which may be left unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hoopframe-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return files.join(
        get_checkpoint_dir(spark), f"hoopframe-{purpose}-{uuid.uuid4().hex}"
    )


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set; otherwise log and return a new scratch path."""
    if output_dir:
        return output_dir
    fallback_dir = new_scratch_path(spark, "output")
    log.warning("No output folder was given; writing to %s", fallback_dir)
    return fallback_dir


def materialize(
    rows: DataFrame,
    partition_by: str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write a DataFrame to the checkpoint directory and read it back to avoid recomputation.

    Args:
        partition_by: A column that downstream steps filter on, to enable partition pruning.
        options: Options for the Parquet writer.
    """
    path = _allocate_table_path(rows.sparkSession, _scope.get())
    rows.write.options(**(options or {})).parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class LoopState:
    """Materialized state of an iterative job. Writing a new state deletes the previous one."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._path: str | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize and return the next state, which may depend on the previous state."""
        path = _allocate_table_path(self._spark, _scope.get())
        rows.write.option("parquet.enable.dictionary", False).parquet(path)
        if self._path:
            _remove_table(self._spark, self._path)
        self._path = path
        return self._spark.read.schema(rows.schema).parquet(path)


class LoopHistory:
    """The output of every step of an iterative job, retained until the ``with`` block exits.

    Each step is written once to a table bucketed by ``key``, so multiple steps can be grouped or
    joined on that key without a shuffle.

    Args:
        start: The initial rows, stored as step -1.
    """

    def __init__(self, start: DataFrame, key: str, n_buckets: int) -> None:
        self._spark = start.sparkSession
        self._name = f"hoopframe_history_{uuid.uuid4().hex}"
        # Qualify the path, as the catalog resolves relative paths against the warehouse directory.
        file_system, path = files.resolve(
            self._spark, _allocate_table_path(self._spark, _scope.get())
        )
        self._path = file_system.makeQualified(path).toString()
        writer = start.withColumn("step", F.lit(-1)).write.bucketBy(n_buckets, key)
        writer.option("parquet.enable.dictionary", False).saveAsTable(
            self._name, "parquet", partitionBy="step", path=self._path
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._spark.sql(f"DROP TABLE {self._name}")
        _remove_table(self._spark, self._path)

    def append(self, step: int, rows: DataFrame) -> None:
        """Append a step's rows. They must have the same columns as ``start``, in the same order."""
        rows.withColumn("step", F.lit(step)).write.insertInto(self._name)

    def read(self, steps: Sequence[int]) -> DataFrame:
        """Read the rows for the given steps, including the ``step`` column."""
        return self._spark.table(self._name).where(F.col("step").isin(list(steps)))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete intermediate tables written in the block on exit. Output tables are retained.

    Results may depend on the intermediate tables, so write or show them inside the block. Can also
    decorate a job that returns a saved output. Scopes in other threads are not affected.
    """
    scratch_tables: dict[str, SparkSession] = {}
    token = _scope.set(scratch_tables)
    try:
        yield
    finally:
        _scope.reset(token)
        for path, spark in scratch_tables.items():
            _remove_table(spark, path)


def stores_result[**P](step: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a step to materialize its result and then delete its intermediate tables."""

    @wraps(step)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        outer_scope = _scope.get()
        with scratch_scope():
            df = step(*args, **kwargs)
            path = _allocate_table_path(df.sparkSession, outer_scope)
            df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    return wrapper


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame via Arrow from a few driver-side rows, such as model weights."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def _allocate_table_path(
    spark: SparkSession, scope: dict[str, SparkSession] | None
) -> str:
    path = new_scratch_path(spark, "scratch")
    if scope is not None:
        scope[path] = spark
    return path


def _remove_table(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = files.resolve(spark, path)
    file_system.delete(hadoop_path, True)
