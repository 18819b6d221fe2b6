"""Read and write token ids as Arrow files of fixed-length sequences.

Documents are concatenated in ascending id order and split into sequences. Each range partition
is written as one Arrow IPC file: uncompressed record batches followed by a footer index. Every
batch except the last holds the same number of sequences, so a reader can memory-map the file for
zero-copy random access. A sequence has four columns:

- ``ids``: a fixed-size list of uint16 if the vocabulary fits, otherwise uint32
- ``mask``: a fixed-size list of booleans, false for the padding at the end of a file
- ``doc_ids``, ``doc_ends``: the documents that end in the sequence, and their exclusive end offsets

A Parquet manifest in the same folder lists the files. It is committed last, and each task renames
its temporary file only once complete, so executor failures never expose partial output to readers.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoopframe.llm import tasks
from hoopframe.llm.tokens import Vocabulary, as_binary
from hoopframe.session import get_shuffle_partitions
from hoopframe.sources import files

MANIFEST_NAME = "manifest"
MANIFEST_SCHEMA = pa.schema(
    {"file": pa.string(), "n_sequences": pa.int64(), "n_tokens": pa.int64()}
)
DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)


@dataclass(frozen=True)
class TokenFileLayout:
    """Token file settings: sequence length, sequences per batch, and the padding token id."""

    sequence_length: int = 2048
    batch_sequences: int = 512
    pad_id: int = 0

    def schema(self, id_type: pa.DataType) -> pa.Schema:
        """Return the Arrow schema of a sequence."""
        return pa.schema(
            {
                "ids": pa.list_(id_type, self.sequence_length),
                "mask": pa.list_(pa.bool_(), self.sequence_length),
                "doc_ids": pa.list_(pa.int64()),
                "doc_ends": pa.list_(pa.int32()),
            }
        )


class TokenFile:
    """Random-access reader for the sequences in one file. Local files are memory-mapped."""

    def __init__(self, location: str) -> None:
        file_system, path = _resolve(location)
        is_local = isinstance(file_system, LocalFileSystem)
        source = pa.memory_map(path) if is_local else file_system.open_input_file(path)
        self._reader = pa.ipc.open_file(source)
        self._batch_sequences = len(self._reader.get_batch(0))
        n_full_batches = self._reader.num_record_batches - 1
        self._length = n_full_batches * self._batch_sequences + len(
            self._reader.get_batch(n_full_batches)
        )

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, index: int) -> tuple[pa.Array, pa.Array]:
        """Return a sequence's token ids and mask as zero-copy views."""
        if not 0 <= index < self._length:
            raise IndexError(
                f"The file has {self._length} sequences, and no number {index}"
            )
        batch_index, row_index = divmod(index, self._batch_sequences)
        batch = self._reader.get_batch(batch_index)
        return batch["ids"][row_index].values, batch["mask"][row_index].values

    def batches(self) -> tasks.Batches:
        """Iterate over all record batches in order."""
        return map(self._reader.get_batch, range(self._reader.num_record_batches))


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    end_id: int,
    layout: TokenFileLayout = TokenFileLayout(),
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write the token ids in ``doc_id`` order.

    A null or empty text produces only the end id, and a long text spans several sequences. Rows
    with duplicate ids are all written, ordered by text, and null ids sort first. Other columns
    are ignored. Empty input produces an empty manifest and no token files.

    Args:
        folder: A path or URI accessible to all executors through both Spark and PyArrow.
            If it already contains a manifest, Spark raises an error and nothing is written.
    """
    max_token_id = max(
        end_id, layout.pad_id, *vocabulary.tokenizer().get_vocab().values()
    )
    schema = layout.schema(pa.uint16() if max_token_id < 2**16 else pa.uint32())
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )

    def write_partition(batches: tasks.Batches) -> Iterator[tuple]:
        return _write_file(
            folder,
            _iter_sequence_batches(vocabulary.encode(batches, end_id), layout, schema),
        )

    tasks.map_to_rows(sorted_texts, write_partition, MANIFEST_SCHEMA).write.parquet(
        files.join(folder, MANIFEST_NAME)
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``n_sequences``, ``n_tokens`` and the global token offset ``start`` per ``file``."""
    preceding_window = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    manifest = spark.read.parquet(files.join(folder, MANIFEST_NAME))
    return manifest.withColumn(
        "start", F.coalesce(F.sum("n_tokens").over(preceding_window), F.lit(0))
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset, excluding padding. ``ids`` holds
    little-endian uint32 token ids, including the end id.
    """
    manifest = read_manifest(spark, folder).select("file", "start")
    repartitioned = manifest.repartition(get_shuffle_partitions(spark))
    return tasks.map_to_columns(
        repartitioned, partial(_read_files, folder), DOCUMENTS_SCHEMA
    )


def _resolve(location: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        location if urlparse(location).scheme else Path(location).absolute()
    )


def _write_file(folder: str, batches: tasks.Batches) -> Iterator[tuple]:
    """Write this partition's batches, if any, to a file and yield its manifest row."""
    if (first_batch := next(batches, None)) is None:
        return
    file_system, path = _resolve(folder)
    file_system.create_dir(path)
    file_name = f"tokens-{TaskContext.get().partitionId():08d}.arrow"
    temp_path = files.join(path, f".{file_name}.{uuid.uuid4().hex}")
    n_sequences = n_tokens = 0
    with file_system.open_output_stream(temp_path) as sink:
        with pa.ipc.new_file(sink, first_batch.schema) as writer:
            for batch in chain([first_batch], batches):
                writer.write_batch(batch)
                n_sequences += len(batch)
                n_tokens += batch["mask"].flatten().true_count
    file_system.move(temp_path, files.join(path, file_name))
    yield file_name, n_sequences, n_tokens


def _iter_sequence_batches(
    encoded: Iterator[tuple], layout: TokenFileLayout, schema: pa.Schema
) -> tasks.Batches:
    """Pack a stream of encoded documents into batches of fixed-length sequences."""
    tokens_per_batch = layout.sequence_length * layout.batch_sequences
    ids = np.empty(0, np.uint32)
    doc_ends = np.empty(0, np.int64)
    doc_ids = pa.array([], pa.int64())
    for batch, new_ids, lengths in encoded:
        doc_ends = np.append(doc_ends, len(ids) + np.cumsum(lengths))
        ids = np.append(ids, new_ids)
        doc_ids = pa.concat_arrays([doc_ids, batch["doc_id"]])
        while len(ids) >= tokens_per_batch:
            n_complete_docs = np.searchsorted(doc_ends, tokens_per_batch, "right")
            yield _as_batch(
                ids[:tokens_per_batch],
                doc_ends[:n_complete_docs],
                doc_ids[:n_complete_docs],
                layout,
                schema,
            )
            ids = ids[tokens_per_batch:]
            doc_ends = doc_ends[n_complete_docs:] - tokens_per_batch
            doc_ids = doc_ids[n_complete_docs:]
    if len(ids):
        yield _as_batch(ids, doc_ends, doc_ids, layout, schema)


def _as_batch(
    ids: np.ndarray,
    doc_ends: np.ndarray,
    doc_ids: pa.Array,
    layout: TokenFileLayout,
    schema: pa.Schema,
) -> pa.RecordBatch:
    seq_len = layout.sequence_length
    padded = np.pad(ids, (0, -len(ids) % seq_len), constant_values=layout.pad_id)
    list_offsets = np.searchsorted(
        doc_ends, np.arange(0, len(padded) + 1, seq_len), "right"
    ).astype(np.int32)
    columns = [
        pa.FixedSizeListArray.from_arrays(pa.array(padded), seq_len),
        pa.FixedSizeListArray.from_arrays(
            pa.array(np.arange(len(padded)) < len(ids)), seq_len
        ),
        pa.ListArray.from_arrays(list_offsets, doc_ids),
        pa.ListArray.from_arrays(list_offsets, (doc_ends - 1) % seq_len + 1),
    ]
    return pa.record_batch(columns, names=schema.names).cast(schema)


def _read_files(folder: str, batches: tasks.Batches) -> Iterator[list]:
    for file_name, start in tasks.records(batches):
        pending_ids = np.empty(0, np.uint32)
        for batch in TokenFile(files.join(folder, file_name)).batches():
            seq_indices = batch["doc_ends"].value_parent_indices().to_numpy()
            doc_ends = (
                seq_indices * batch["ids"].type.list_size
                + batch["doc_ends"].flatten().to_numpy()
            )
            offsets = np.append(0, len(pending_ids) + doc_ends)
            ids = np.append(pending_ids, batch["ids"].flatten().to_numpy())
            lengths = np.diff(offsets)
            packed_ids = as_binary(ids[: offsets[-1]], lengths)
            yield [
                batch["doc_ids"].flatten(),
                start + offsets[:-1],
                lengths,
                packed_ids,
            ]
            start = start + offsets[-1]
            pending_ids = ids[offsets[-1] :]
