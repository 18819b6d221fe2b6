"""Pack documents into training sequences using hierarchical best-fit bin packing.

Each task tokenizes its documents and packs them by best-fit decreasing. Nearly full bins are
final, and their tokens are never shuffled. Underfull bins are tree-merged across partitions: each
node packs its children's bins as items, and passes only the underfull results to its parent.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopframe.llm import tasks
from hoopframe.llm.tokens import Vocabulary, as_binary
from hoopframe.operators.joins import lookup_join
from hoopframe.sources.scratch import materialize

# A bin id is the partition id shifted left by this many bits, plus an index within the partition.
PARTITION_SHIFT = 33

PLACEMENT_FIELDS = [
    ("bin", pa.int64()),
    ("offset", pa.int64()),
    ("is_open", pa.bool_()),
]
PIECES_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("piece", pa.int32()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids", pa.binary()),
        *PLACEMENT_FIELDS,
    ]
)
ITEMS_SCHEMA = pa.schema(
    [("item", pa.int64()), ("length", pa.int64()), *PLACEMENT_FIELDS]
)


@dataclass(frozen=True)
class Packing:
    """Sequence packing parameters.

    Attributes:
        capacity: The maximum number of tokens in a sequence.
        full_share: The fraction of capacity at which a bin is considered final.
        fan_in: The number of children per node in the merge tree.
        most_open: The maximum number of bins one best-fit round leaves open, emptiest first. All
            other bins are finalized as they are, which bounds the input size of every node.
    """

    capacity: int = 2048
    full_share: float = 0.99
    fan_in: int = 16
    most_open: int = 4096

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.fan_in < 2:
            raise ValueError("capacity must be at least 1, and fan_in at least 2")

    def best_fit(
        self, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each item's bin id (the index of the bin's first item), offset and open-bin flag."""
        bin_ids, offsets = np.empty((2, len(lengths)), np.int64)
        open_bins: list[tuple[int, int]] = []
        order = np.argsort(-lengths, kind="stable")
        for item, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
            best_idx = bisect_left(open_bins, (length, 0))
            free_space, bin_id = (
                open_bins.pop(best_idx)
                if best_idx < len(open_bins)
                else (self.capacity, item)
            )
            bin_ids[item], offsets[item] = bin_id, self.capacity - free_space
            if free_space > length:
                insort(open_bins, (free_space - length, bin_id))
        slack = (1 - self.full_share) * self.capacity
        underfull_bins = [
            bin_id for free_space, bin_id in reversed(open_bins) if free_space > slack
        ]
        return bin_ids, offsets, np.isin(bin_ids, underfull_bins[: self.most_open])


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, end_id: int, packing: Packing = Packing()
) -> DataFrame:
    """Pack documents into sequences, returning one row per document piece with its position.

    A document is the token ids of its ``text`` followed by ``end_id``. It is split only if it
    exceeds the sequence capacity, into full-length pieces and a remainder. The output columns are
    ``doc_id``, ``piece`` (zero-based), ``start`` (in the document), ``length``, ``ids``
    (little-endian uint32), ``sequence_id`` and ``offset`` (in the sequence, without gaps).

    A null or empty text encodes to just ``end_id``. ``doc_id`` is only passed through, so duplicate
    rows are packed separately and a null id stays null. Pieces of equal length are placed in input
    order. Other columns are ignored, and empty input returns an empty result.
    """
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    pack_fn = partial(_pack_partition, vocabulary, end_id, packing)
    pieces = materialize(
        tasks.map_to_columns(texts, pack_fn, PIECES_SCHEMA), partition_by="is_open"
    )
    merged = _tree_merge_bins(pieces, packing, packing.fan_in)
    return merged.withColumnRenamed("bin", "sequence_id")


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence: concatenated ``ids``, and piece ``doc_ids`` and ``offsets``."""
    return (
        pieces.groupBy("sequence_id")
        .agg(F.expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS parts"))
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (joined, part) -> concat(joined, part)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def _tree_merge_bins(
    items: DataFrame, packing: Packing, partitions_per_node: int
) -> DataFrame:
    """Assign final bins to materialized items by recursively merging open bins across partitions."""
    open_items = items.filter("is_open")
    open_bins = (
        open_items.groupBy("bin")
        .agg(F.sum("length").alias("length"))
        .withColumn(
            "node",
            F.expr(f"shiftright(bin, {PARTITION_SHIFT}) div {partitions_per_node}"),
        )
    )
    ordered = tasks.repartition_and_sort(open_bins, ["node"], ["bin"])
    assignments = materialize(
        tasks.map_to_columns(ordered, partial(_pack_nodes, packing), ITEMS_SCHEMA)
    )
    open_beyond_first_node = (
        f"is_open AND shiftright(bin, {PARTITION_SHIFT}) >= {partitions_per_node}"
    )
    if not assignments.filter(open_beyond_first_node).isEmpty():
        assignments = _tree_merge_bins(
            assignments, packing, partitions_per_node * packing.fan_in
        )
    bin_mapping = assignments.selectExpr("item", "bin AS target", "offset AS shift")
    reassigned = lookup_join(open_items, bin_mapping, {"bin": "item"}).withColumns(
        {"bin": F.col("target"), "offset": F.col("offset") + F.col("shift")}
    )
    return (
        items.filter("NOT is_open")
        .unionByName(reassigned.select(items.columns))
        .drop("is_open")
    )


def _pack_partition(
    vocabulary: Vocabulary, end_id: int, packing: Packing, batches: tasks.Batches
) -> Iterator[list]:
    next_bin_id = TaskContext.get().partitionId() << PARTITION_SHIFT
    for batch, token_ids, doc_lengths in vocabulary.encode(batches, end_id):
        n_pieces = -(-doc_lengths // packing.capacity)
        doc_idx = np.repeat(np.arange(len(batch)), n_pieces)
        piece_idx = tasks.concat_ranges(np.zeros_like(n_pieces), n_pieces)
        starts = piece_idx * packing.capacity
        lengths = np.minimum(doc_lengths[doc_idx] - starts, packing.capacity)
        local_bin_ids, offsets, is_open = packing.best_fit(lengths)
        metadata_columns = [
            batch["doc_id"].take(doc_idx),
            piece_idx.astype(np.int32),
            starts,
            lengths,
        ]
        yield [
            *metadata_columns,
            as_binary(token_ids, lengths),
            next_bin_id + local_bin_ids,
            offsets,
            is_open,
        ]
        next_bin_id += len(lengths)


def _pack_nodes(packing: Packing, batches: tasks.Batches) -> Iterator[list]:
    for node in tasks.groups(batches, ["node"]):
        bin_ids = node["bin"].to_numpy()
        lengths = node["length"].to_numpy()
        local_bin_ids, offsets, is_open = packing.best_fit(lengths)
        yield [bin_ids, lengths, bin_ids[local_bin_ids], offsets, is_open]
