"""A file-based table partitioned by season."""

import json
import uuid
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hoopframe.sources import csv_files, files
from hoopframe.sources.league import filter_by_seasons
from hoopframe.sources.scratch import COMPACT_PARQUET_OPTIONS

WRITE_OPTIONS = {
    "parquet": COMPACT_PARQUET_OPTIONS,
    "csv": csv_files.WRITE_OPTIONS | csv_files.GZIP_OPTIONS,
}
READ_OPTIONS = {"parquet": {}, "csv": csv_files.READ_BACK_OPTIONS}

# Concurrent writers let a task keep one file open per season instead of sorting its rows first.
MAX_OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"
MAX_OPEN_FILES = 16


class SeasonTable:
    """A single-writer table partitioned as ``<folder>/<name>/season=<year>``.

    Data is stored as Parquet or as gzipped CSV with a header. The format and schema are saved in a
    metadata file alongside the data, so that CSV and empty tables round-trip correctly.

    Args:
        file_format: The output file format.
    """

    def __init__(
        self, spark: SparkSession, folder: str, name: str, file_format: str = "parquet"
    ) -> None:
        if file_format not in WRITE_OPTIONS:
            raise ValueError(
                f"Unknown format {file_format!r}; use one of {list(WRITE_OPTIONS)}"
            )
        self.spark = spark
        self.file_format = file_format
        self.folder = folder
        self.name = name
        self.path = files.join(folder, name)
        self._layout_note = files.join(self.path, "_layout.json")
        self._pending_note = files.join(self.path, "_pending.json")

    def exists(self) -> bool:
        """Return whether the table has been written or declared."""
        return self._read_note(self._layout_note) is not None

    def declare(self, schema: StructType) -> None:
        """Save the format and schema metadata, so that a table with no data reads as empty."""
        files.register_output_path(self.spark, self.folder, self.name)
        metadata = {
            "format": self.file_format,
            "schema": schema.toNullable().jsonValue(),
        }
        if self._read_note(self._layout_note) != metadata:
            files.write_text(self.spark, self._layout_note, json.dumps(metadata))

    def read(self, seasons: Collection[int] | None = None) -> DataFrame:
        """Read the given seasons, or the whole table if ``seasons`` is ``None``."""
        metadata = self._read_note(self._layout_note)
        if metadata is None:
            raise FileNotFoundError(f"No table has been saved at {self.path}")
        schema = StructType.fromJson(metadata["schema"])
        reader = self.spark.read.format(metadata["format"]).options(
            **READ_OPTIONS[metadata["format"]]
        )
        return filter_by_seasons(
            reader.schema(schema).load(self.path).select(schema.names), seasons
        )

    def write(self, df: DataFrame) -> DataFrame:
        """Overwrite the whole table and read it back."""
        self._replacing(df, "static").partitionBy("season").save(self.path)
        self.declare(df.schema)
        return self.read()

    def append(self, df: DataFrame) -> None:
        """Append rows to the table."""
        self._check_format()
        self._writer(df).mode("append").partitionBy("season").save(self.path)
        self.declare(df.schema)

    def write_seasons(
        self, df: DataFrame, seasons: Collection[int] | None
    ) -> DataFrame:
        """Overwrite the given season partitions and read them back.

        Requested seasons with no rows in ``df`` are emptied, and other partitions are left
        untouched. ``None`` overwrites the whole table.
        """
        if seasons is None:
            return self.write(df)
        self._check_format()
        observation = Observation()
        observed_df = filter_by_seasons(df, seasons).observe(
            observation, F.collect_set("season").alias("all")
        )
        self._replacing(observed_df, "dynamic").partitionBy("season").save(self.path)
        for season in set(seasons) - set(observation.get["all"]):
            partition_dir = files.join(self.path, f"season={season}")
            if files.exists(self.spark, partition_dir):
                self._replacing(df.drop("season").limit(0), "static").save(
                    partition_dir
                )
        self.declare(df.schema)
        return self.read(seasons)

    def update_seasons(
        self, transform: Callable[[DataFrame], DataFrame], seasons: Collection[int]
    ) -> None:
        """Apply ``transform`` to the given season partitions and overwrite them with the result.

        The result is fully staged before any existing file is replaced. If an update is
        interrupted during the overwrite, the next update completes it from the staged data.
        """
        self._finish_pending_update()
        if not seasons:
            return
        staging_dir = f"_staged/{uuid.uuid4().hex}"
        transform(self.read(seasons)).write.parquet(files.join(self.path, staging_dir))
        pending = {"staged": staging_dir, "seasons": sorted(seasons)}
        files.write_text(self.spark, self._pending_note, json.dumps(pending))
        self._finish_pending_update()
        file_system, staging_path = files.resolve(
            self.spark, files.join(self.path, staging_dir)
        )
        file_system.delete(staging_path, True)

    def _finish_pending_update(self) -> None:
        if pending := self._read_note(self._pending_note):
            staged_df = self.spark.read.parquet(
                files.join(self.path, pending["staged"])
            )
            self.write_seasons(staged_df, pending["seasons"])
            files.write_text(self.spark, self._pending_note, "")

    def _check_format(self) -> None:
        metadata = self._read_note(self._layout_note)
        if metadata and metadata["format"] != self.file_format:
            raise ValueError(
                f"{self.path} is stored as {metadata['format']}, not {self.file_format}"
            )

    def _read_note(self, path: str) -> dict | None:
        text = files.read_text(self.spark, path)
        return json.loads(text) if text else None

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        files.register_output_path(self.spark, self.folder, self.name)
        if df.sparkSession.conf.get(MAX_OPEN_FILES_CONF, None) is None:
            df.sparkSession.conf.set(MAX_OPEN_FILES_CONF, MAX_OPEN_FILES)
        return df.write.format(self.file_format).options(
            **WRITE_OPTIONS[self.file_format]
        )

    def _replacing(self, df: DataFrame, overwrite_mode: str) -> DataFrameWriter:
        return (
            self._writer(df)
            .mode("overwrite")
            .option("partitionOverwriteMode", overwrite_mode)
        )
