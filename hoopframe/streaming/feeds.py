"""Streaming sources and sinks."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from hoopframe.operators.ordering import top_n_per_group
from hoopframe.sources import files
from hoopframe.sources.change_log import COMPACTION_INTERVAL, ChangeLog
from hoopframe.sources.schemas import ALL_TABLE_SCHEMAS
from hoopframe.sources.scratch import LoopState
from hoopframe.sources.season_table import SeasonTable


def read_feed(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory using an input table's declared schema."""
    reader = spark.readStream.schema(ALL_TABLE_SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


@dataclass(frozen=True)
class Sink:
    """An output directory for streaming tables and checkpoints.

    Attributes:
        interval: The trigger interval, such as ``"1 minute"``. If ``None``, a query processes all
            available data and then stops.
        merge_every: The number of batches between compactions of a table's change log.
    """

    spark: SparkSession
    folder: str
    interval: str | None = None
    merge_every: int = COMPACTION_INTERVAL

    def table(self, name: str, schema: StructType | None = None) -> SeasonTable:
        """Return a table in this sink. If given a schema, it is readable before the first write."""
        table = SeasonTable(self.spark, self.folder, name)
        if schema is not None:
            table.declare(schema)
        return table

    def log(
        self,
        name: str,
        resolve: Callable[[DataFrame], DataFrame],
        schema: StructType | None = None,
    ) -> ChangeLog:
        """Return a merge-on-read change log in this sink."""
        change_log = ChangeLog(self.spark, self.folder, name, resolve, self.merge_every)
        if schema is not None:
            change_log.declare(schema)
        return change_log

    def append(self, df: DataFrame, name: str) -> StreamingQuery:
        """Append a stream to a table with exactly-once semantics."""
        path = self.table(name, df.schema).path
        return (
            self._writer(df, name).format("parquet").partitionBy("season").start(path)
        )

    def upsert(
        self, aggregates: DataFrame, name: str, key: Sequence[str]
    ) -> StreamingQuery:
        """Upsert each micro-batch's updated aggregates. Read the result with ``read_upserted``."""
        schema = aggregates.withColumn("batch_id", F.lit(0).cast("long")).schema
        change_log = self.log(name, partial(_get_latest_rows, key), schema)

        def append_changes(batch_df: DataFrame, batch_id: int) -> None:
            change_log.append(
                batch_df.withColumn("batch_id", F.lit(batch_id).cast("long")), batch_id
            )

        return self.for_each_batch(aggregates, name, append_changes)

    def read_upserted(self, name: str, key: Sequence[str]) -> DataFrame:
        """Read the latest aggregates for each key."""
        return self.log(name, partial(_get_latest_rows, key)).read().drop("batch_id")

    def for_each_batch(
        self, df: DataFrame, name: str, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Call ``process_batch`` with each micro-batch and its ID.

        The last batch may be replayed after a restart.

        Each batch is materialized and read back through the sink's session, so it can be reused
        and its joins run with adaptive query execution, which is disabled for streaming queries.
        """
        batch_state = LoopState(self.spark)

        def materialize_and_process(batch_df: DataFrame, batch_id: int) -> None:
            process_batch(batch_state.advance(batch_df), batch_id)

        return (
            self._writer(df, name)
            .outputMode("update")
            .foreachBatch(materialize_and_process)
            .start()
        )

    def _writer(self, df: DataFrame, name: str) -> DataStreamWriter:
        checkpoint_dir = files.join(self.folder, "_checkpoints", name)
        writer = df.writeStream.option("checkpointLocation", checkpoint_dir)
        if self.interval is None:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.interval)


def _get_latest_rows(key: Sequence[str], changes: DataFrame) -> DataFrame:
    return top_n_per_group(changes, key, [F.desc("batch_id")], 1, "version").drop(
        "version"
    )
