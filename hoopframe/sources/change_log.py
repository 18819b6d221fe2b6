"""A streaming table stored as per-batch changes, so write cost scales with batch size."""

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hoopframe.sources import files

COMPACTION_INTERVAL = 32
CHANGES, MERGED = "changes", "merged"


class ChangeLog:
    """A single-writer change log with one Parquet part per batch in ``<folder>/<name>``.

    A part is committed once its marker exists in ``_parts``. Periodically, a batch is compacted
    with all earlier batches, and readers start from the latest compacted part.

    Args:
        resolve: Reduces the rows of any set of parts to the current records, with the same columns.
        merge_every: The compaction interval, i.e. the maximum number of parts a reader resolves.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        resolve: Callable[[DataFrame], DataFrame],
        merge_every: int = COMPACTION_INTERVAL,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.name = name
        self.path = files.join(folder, name)
        self._resolve = resolve
        self._merge_every = merge_every
        self._schema_note = files.join(self.path, "_schema.json")
        self._written: set[str] = set()

    def declare(self, schema: StructType) -> None:
        """Register the table and save its schema if absent, so a log without parts reads empty."""
        files.register_output_path(self.spark, self.folder, self.name)
        if not files.read_text(self.spark, self._schema_note):
            files.write_text(self.spark, self._schema_note, schema.toNullable().json())

    def read(self) -> DataFrame:
        """Return the current snapshot of the table, with all committed batches applied."""
        return self._resolve(self._rows(self._current_parts()))

    def append(self, changes: DataFrame, batch_id: int) -> None:
        """Commit a batch's changes. Replaying the latest committed batch is a no-op.

        Raises:
            ValueError: A later batch is already committed, so the stream has lost its checkpoint.
        """
        parts = self._current_parts()
        last_id = int(parts[-1].partition("-")[0]) if parts else -1
        if batch_id < last_id:
            raise ValueError(
                f"{self.path} holds batch {last_id} already, but {batch_id} arrived"
            )
        if batch_id == last_id:
            return
        part_type = CHANGES
        if len(parts) >= self._merge_every:
            part_type = MERGED
            changes = self._resolve(self._rows(parts).unionByName(changes))
        part = f"{batch_id:012d}-{part_type}-{uuid.uuid4().hex}"
        changes.write.parquet(files.join(self.path, part))
        files.write_text(self.spark, files.join(self.path, "_parts", part), "")
        if part_type == MERGED:
            self._remove_own_parts_before(parts[0])
        self._written.add(part)

    def _current_parts(self) -> list[str]:
        parts = files.list_file_names(self.spark, files.join(self.path, "_parts"))
        compacted_indices = [
            index for index, part in enumerate(parts) if f"-{MERGED}-" in part
        ]
        return parts[max(compacted_indices, default=0) :]

    def _rows(self, parts: list[str]) -> DataFrame:
        if not (schema_json := files.read_text(self.spark, self._schema_note)):
            raise FileNotFoundError(f"No table has been saved at {self.path}")
        reader = self.spark.read.schema(StructType.fromJson(json.loads(schema_json)))
        return reader.parquet(*[files.join(self.path, part) for part in parts])

    def _remove_own_parts_before(self, oldest_retained: str) -> None:
        """Delete this run's parts older than the previous compaction; readers may use the rest."""
        for part in [part for part in self._written if part < oldest_retained]:
            self._written.remove(part)
            for path in (
                files.join(self.path, "_parts", part),
                files.join(self.path, part),
            ):
                file_system, hadoop_path = files.resolve(self.spark, path)
                file_system.delete(hadoop_path, True)
