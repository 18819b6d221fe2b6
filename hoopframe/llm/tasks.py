"""Helpers for running NumPy and Arrow code in Spark tasks on batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from hoopframe.session import get_shuffle_partitions
from hoopframe.sources import files
from hoopframe.sources.scratch import new_scratch_path

Batches = Iterator[pa.RecordBatch]

ROWS_PER_BATCH = 2048
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BYTES_PER_BATCH = 8_000_000

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def map_to_columns(
    df: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema: pa.Schema
) -> DataFrame:
    """Apply ``func`` to each partition. It must yield one list of columns per output batch."""
    _distribute_library(df.sparkSession)
    _limit_arrow_batch_size(df.sparkSession)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batch for batch in batches if len(batch)):
            yield pa.record_batch(list(columns), schema=schema)
            # Otherwise Arrow's pool and NumPy's heap would each retain their peak allocation.
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, from_arrow_schema(schema))


def map_to_rows(
    df: DataFrame, func: Callable[[Batches], Iterable[tuple]], schema: pa.Schema
) -> DataFrame:
    """Apply ``func`` to each partition. It must yield one tuple per output row."""

    def to_columns(batches: Batches) -> Iterator[list]:
        for rows in batched(func(batches), ROWS_PER_BATCH):
            yield list(zip(*rows, strict=True))

    return map_to_columns(df, to_columns, schema)


def repartition_and_sort(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Repartition by key and sort within partitions for ``groups``. Group sizes must be bounded.

    Groups are compute-heavy for their size, so the partition count is fixed, not sized by bytes.
    """
    n_partitions = get_shuffle_partitions(df.sparkSession)
    return df.repartition(n_partitions, *keys).sortWithinPartitions(*keys, *order_by)


def groups(batches: Batches, keys: Sequence[str]) -> Batches:
    """Yield one batch per group of consecutive rows with equal, non-null keys.

    Unlike ``applyInArrow``, this has almost no per-group overhead, and most groups here are tiny.
    """
    buffer, current_key = [], None
    for batch in batches:
        key_changed = np.zeros(len(batch) - 1, bool)
        for key in keys:
            key_changed |= pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(False)
        slices = list(_split_batch(batch, np.flatnonzero(key_changed) + 1))
        if buffer and current_key != [batch[key][0] for key in keys]:
            yield pa.concat_batches(buffer)
            buffer = []
        buffer.append(slices[0])
        if len(slices) > 1:
            yield pa.concat_batches(buffer)
            yield from slices[1:-1]
            buffer = [slices[-1]]
        current_key = [batch[key][-1] for key in keys]
    if buffer:
        yield pa.concat_batches(buffer)


def slice_batches(batches: Batches, column: str, max_bytes: int) -> Batches:
    """Split batches into slices with at most ``max_bytes`` of a text column, plus one row."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), dtype=np.int64
        )
        target_bytes = end_offsets[-1] // (end_offsets[-1] // max_bytes + 1) + 1
        yield from _split_batch(
            batch, np.flatnonzero(np.diff(end_offsets // target_bytes)) + 1
        )


def records(batches: Batches) -> Iterator[tuple]:
    """Yield rows as tuples of Python values, converting them in small chunks."""
    for batch in batches:
        for chunk in _split_batch(batch, range(256, len(batch), 256)):
            yield from zip(
                *(column.to_pylist() for column in chunk.columns), strict=True
            )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    indices = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    indices += np.arange(len(indices))
    return indices


def as_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def arrow_schema(df: DataFrame) -> pa.Schema:
    """Return the Arrow schema that tasks receive, for functions that pass columns through."""
    return to_arrow_schema(df.schema)


def _split_batch(batch: pa.RecordBatch, boundaries: Iterable[int]) -> Batches:
    return (
        batch.slice(start, end - start)
        for start, end in pairwise([0, *boundaries, len(batch)])
    )


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless the session already configures one.

    The JVM and the Python worker each hold several off-heap copies of a batch.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BYTES_PER_BATCH)


def _distribute_library(spark: SparkSession) -> None:
    """Ship this library to the executors once per context, so it need not be installed there."""
    if spark.sparkContext in _contexts_with_library:
        return
    package_dir = Path(__file__).resolve().parents[1]
    # If the library was loaded from an archive, it has already been shipped with the job.
    if package_dir.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        path = f"{new_scratch_path(spark, 'library')}.zip"
        files.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
    _contexts_with_library.add(spark.sparkContext)
