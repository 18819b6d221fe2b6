"""Remove long duplicate substrings using a bucketed suffix array.

A *window* is the first ``length`` bytes of a suffix. One row per window would shuffle many times
the size of the corpus, so consecutive windows in the same bucket are grouped into *runs*:

1. Windows are bucketed by their minimizer, the q-gram with the smallest hash. It depends only on
   the window, so equal windows always share a bucket, and it changes only about every 100 bytes.
2. Runs are counted by hash. A run that is alone in its bucket is unique, and identical runs are
   duplicates in full, so neither needs sorting.
3. For buckets with several distinct runs, one copy of each is fetched and their suffixes are sorted
   by bucket-pointer refinement. Windows that remain tied are duplicates.
4. A bucket too large for one task is split into shorter runs and rebucketed, first by the much
   longer gram shared by all windows of such a run, and finally by single window. No data is skipped.

The large run tables are persisted to executor disk. Writing them as files would cost each task a
row group in memory and, on a mounted directory without Hadoop's native library, several
subprocesses.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from hoopframe.llm import tasks
from hoopframe.llm.sieve import split_by_bitmap_filter, prefiltered_lookup_join
from hoopframe.llm.suffix_array import bucket_pointers
from hoopframe.operators.joins import lookup_join
from hoopframe.sources.scratch import materialize, stores_result

# Splits a text into runs, given its minimizer offset (the anchor) if known. Each run is a tuple of
# (first window offset, window count, minimizer offset, gram used as the bucket key).
RunSplitter = Callable[[bytes, int], Iterator[tuple[int, int, int, bytes]]]

HASH_MULTIPLIER = 0x9E3779B1
WINDOW_BATCH_SIZE = 1 << 16
SORT_BATCH_SIZE = 1 << 17
RUNS_PER_FILE = 1 << 17
SNIPPETS_PER_FILE = 1 << 14

DOCUMENT_KEY = ("doc_id", "checksum")
# Identifies a whole document, or the snippet of it that starts at offset ``base``.
TEXT_KEY = (*DOCUMENT_KEY, "base")
# Identifies runs with identical bytes.
VARIANT_KEY = ("bucket", "digest")

DOCUMENT_FIELDS = [("doc_id", pa.int64()), ("checksum", pa.int64())]
WINDOWS_SCHEMA = pa.schema(
    [*DOCUMENT_FIELDS, ("start", pa.int64()), ("n_windows", pa.int64())]
)
RUNS_SCHEMA = pa.schema(
    [
        *WINDOWS_SCHEMA,
        *[
            (name, pa.int64())
            for name in ("base", "anchor", "copies", "bucket", "digest")
        ],
    ]
)
SNIPPETS_SCHEMA = pa.schema(
    [
        *DOCUMENT_FIELDS,
        *[(name, pa.int64()) for name in ("base", "anchor", "copies")],
        ("data", pa.binary()),
        ("bucket", pa.int64()),
    ]
)
RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "removed": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "kept": pa.binary(),
    }
)


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 400, bucket_runs: int = 1024
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that occurs more than once.

    Each ``text`` is processed in full as UTF-8. All occurrences are removed, including overlapping
    ones within a text, and substrings never span documents. Each input row produces one row with
    ``doc_id``, ``n_bytes``, the maximal ``removed`` byte spans (``end`` is exclusive) and the
    ``kept`` bytes, which may be cut in the middle of a multibyte character.

    Null text is treated as empty, and text shorter than ``length`` is unchanged. A duplicate row
    counts as another occurrence of its text. Ids may be null or non-unique. Other columns are
    ignored, and empty input returns an empty result.

    Args:
        bucket_runs: Maximum number of distinct runs in a bucket that are sorted together. This
            controls how the work is split and does not affect the result.
    """
    if length < 1:
        raise ValueError("length must be at least 1")
    binary_df = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "binary(coalesce(text, '')) AS data"
    )
    texts = binary_df.selectExpr(
        "doc_id",
        "crc32(data) AS checksum",
        "0L AS base",
        "0L AS anchor",
        "1L AS copies",
        "data",
    )
    with ExitStack() as cleanup:
        duplicates_df = _repeats_by_document(texts, length, bucket_runs, cleanup)
    joined_df = prefiltered_lookup_join(texts, duplicates_df, DOCUMENT_KEY)
    remove_spans = partial(_remove_spans, length)
    return tasks.map_to_rows(
        joined_df.select("doc_id", "data", "starts", "counts"),
        remove_spans,
        RESULT_SCHEMA,
    )


@stores_result
def _repeats_by_document(
    texts: DataFrame, length: int, bucket_runs: int, cleanup: ExitStack
) -> DataFrame:
    splitters = [
        partial(_runs_by_minimizer, length),
        partial(_runs_on_grid, length, max(1, length // 16)),
        partial(_runs_on_grid, length, 1),
    ]
    return (
        _repeated_windows(texts, splitters, length, bucket_runs, cleanup)
        .groupBy(*DOCUMENT_KEY)
        .agg(F.expr("sort_array(collect_list(struct(start, n_windows))) AS runs"))
        .selectExpr(*DOCUMENT_KEY, "runs.start AS starts", "runs.n_windows AS counts")
    )


def _repeated_windows(
    texts: DataFrame,
    splitters: Sequence[RunSplitter],
    length: int,
    bucket_runs: int,
    cleanup: ExitStack,
) -> DataFrame:
    """Return all duplicate windows in ``texts`` as runs, with their document offsets."""
    runs_df = _runs_in_shared_buckets(texts, splitters[0], length, cleanup)
    first_occurrence = F.min(F.struct(*TEXT_KEY, "start", "n_windows", "anchor")).alias(
        "first"
    )
    variants_df = _persist_to_disk(
        runs_df.groupBy(*VARIANT_KEY)
        .agg(F.sum("copies").alias("copies"), first_occurrence)
        .select(*VARIANT_KEY, "copies", "first.*"),
        cleanup,
    )
    unresolved_buckets_df = (
        variants_df.groupBy("bucket")
        .agg(F.count("*").alias("n_variants"), F.min("copies").alias("fewest"))
        .filter("n_variants > 1 AND fewest = 1")
        .select("bucket", (F.col("n_variants") > bucket_runs).alias("is_crowded"))
    )
    candidates_df = lookup_join(variants_df, unresolved_buckets_df, ["bucket"], "inner")
    # Materialize to truncate lineage, or later plans would repeat the cached plans many times.
    candidates_df = materialize(
        candidates_df.repartition(variants_df.count() // RUNS_PER_FILE + 1)
    )
    buckets_df = tasks.repartition_and_sort(
        _fetch_snippets(texts, candidates_df.filter("NOT is_crowded"), length),
        ["bucket"],
    )
    duplicates_df = lookup_join(
        runs_df, variants_df.filter("copies > 1"), VARIANT_KEY, "left_semi"
    ).select(WINDOWS_SCHEMA.names)
    duplicates_df = duplicates_df.union(
        tasks.map_to_columns(buckets_df, partial(_sort_buckets, length), WINDOWS_SCHEMA)
    )
    overflow_df = candidates_df.filter("is_crowded")
    if not (n_overflow_runs := overflow_df.count()):
        return duplicates_df
    snippets_df = _fetch_snippets(texts, overflow_df, length).select(texts.columns)
    snippets_df = materialize(
        snippets_df.repartition(n_overflow_runs // SNIPPETS_PER_FILE + 1)
    )
    return duplicates_df.union(
        _repeated_windows(snippets_df, splitters[1:], length, bucket_runs, cleanup)
    )


def _runs_in_shared_buckets(
    texts: DataFrame, cutter: RunSplitter, length: int, cleanup: ExitStack
) -> DataFrame:
    with ExitStack() as local_cleanup:
        runs_df = _persist_to_disk(
            tasks.map_to_rows(
                texts, partial(_split_into_runs, cutter, length), RUNS_SCHEMA
            ),
            local_cleanup,
        )
        shared_buckets_df = (
            runs_df.groupBy("bucket")
            .agg(F.sum("copies").alias("n"))
            .filter("n > 1")
            .drop("n")
        )
        matched_df = prefiltered_lookup_join(
            runs_df,
            _persist_to_disk(shared_buckets_df, local_cleanup),
            ["bucket"],
            "left_semi",
        )
        return _persist_to_disk(matched_df, cleanup)


def _fetch_snippets(texts: DataFrame, runs_df: DataFrame, length: int) -> DataFrame:
    """Fetch the bytes of the given runs. Most texts without a matching run skip the shuffle."""
    runs_by_text_df = runs_df.groupBy(*TEXT_KEY).agg(
        F.expr("collect_list((start, n_windows, anchor, copies, bucket)) AS runs")
    )
    candidates_df, _ = split_by_bitmap_filter(
        texts.select(*TEXT_KEY, "data"), runs_df, TEXT_KEY
    )
    joined_df = lookup_join(candidates_df, runs_by_text_df, TEXT_KEY, "inner")
    return tasks.map_to_rows(
        joined_df, partial(_extract_snippets, length), SNIPPETS_SCHEMA
    )


def _persist_to_disk(df: DataFrame, cleanup: ExitStack) -> DataFrame:
    """Eagerly persist a narrow DataFrame so that its size is known, and unpersist it on cleanup."""
    persisted_df = df.persist(StorageLevel.DISK_ONLY)
    cleanup.callback(persisted_df.unpersist)
    persisted_df.count()
    return persisted_df


def _split_into_runs(
    cutter: RunSplitter, length: int, batches: tasks.Batches
) -> Iterator[tuple]:
    for doc_id, checksum, base, known_anchor, copies, data in tasks.records(batches):
        for start, n_windows, anchor, gram in cutter(data, known_anchor):
            bucket = xxh3_64_intdigest(gram, 1) - 2**63
            digest = (
                xxh3_64_intdigest(data[start : start + n_windows + length - 1]) - 2**63
            )
            location = (doc_id, checksum, base + start, n_windows, base, anchor - start)
            yield *location, copies, bucket, digest


def _runs_by_minimizer(length: int, data: bytes, _anchor: int) -> Iterator[tuple]:
    """Yield runs of windows sharing a minimizer q-gram; q is a power of two near ``length / 3``."""
    gram_size = 1 << (max(1, length // 3).bit_length() - 1)
    for chunk_start in range(0, len(data) - length + 1, WINDOW_BATCH_SIZE):
        chunk = np.frombuffer(data, np.uint8)[
            chunk_start : chunk_start + WINDOW_BATCH_SIZE + length - 1
        ]
        hashes = chunk.astype(np.uint32)
        for shift in _doubling_shifts(gram_size):
            hashes = (
                hashes[:-shift] * pow(HASH_MULTIPLIER, shift, 2**32) + hashes[shift:]
            )
        hashes = (hashes ^ (hashes >> 15)) * HASH_MULTIPLIER
        minimizers = hashes.astype(np.int64) << 24 | np.arange(len(hashes))
        for shift in _doubling_shifts(length - gram_size + 1):
            minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])
        boundaries = np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1
        for start, end in pairwise([0, *boundaries.tolist(), len(minimizers)]):
            anchor = chunk_start + minimizers.item(start) % 2**24
            yield chunk_start + start, end - start, anchor, data[
                anchor : anchor + gram_size
            ]


def _doubling_shifts(width: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding aggregate to ``width`` elements by repeated doubling."""
    span = 1
    while span < width:
        yield (shift := min(span, width - span))
        span += shift


def _runs_on_grid(length: int, width: int, data: bytes, anchor: int) -> Iterator[tuple]:
    """Yield runs of ``width`` windows, anchored at the minimizer so that equal windows align."""
    n_windows = len(data) - length + 1
    for cell_start in range(-(-anchor % width), n_windows, width):
        start = max(cell_start, 0)
        end = min(cell_start + width, n_windows)
        yield start, end - start, anchor, data[
            cell_start + width - 1 : cell_start + length
        ]


def _extract_snippets(length: int, batches: tasks.Batches) -> Iterator[tuple]:
    for doc_id, checksum, base, data, runs in tasks.records(batches):
        for start, n_windows, anchor, copies, bucket in map(dict.values, runs):
            snippet = data[start - base : start - base + n_windows + length - 1]
            yield doc_id, checksum, start, anchor, copies, snippet, bucket


def _sort_buckets(length: int, batches: tasks.Batches) -> Iterator[list]:
    """Suffix-sort whole buckets to find duplicate windows, batching small buckets together."""
    buffer, n_bytes = [], 0
    for bucket in tasks.groups(batches, ["bucket"]):
        buffer.append(bucket)
        n_bytes += bucket["data"].total_values_length
        if n_bytes >= SORT_BATCH_SIZE:
            yield _find_duplicate_windows(pa.concat_batches(buffer), length)
            buffer, n_bytes = [], 0
    if buffer:
        yield _find_duplicate_windows(pa.concat_batches(buffer), length)


def _find_duplicate_windows(snippets: pa.RecordBatch, length: int) -> list:
    """Return the runs of windows that share their fully refined bucket with another window."""
    snippet_bytes = snippets["data"].to_pylist()
    sizes = np.array([len(snippet) for snippet in snippet_bytes])
    snippet_ids = np.repeat(np.arange(len(snippet_bytes)), sizes)
    suffix_lengths = np.cumsum(sizes)[snippet_ids] - np.arange(len(snippet_ids))
    windows = np.flatnonzero(suffix_lengths >= length)
    pointers = bucket_pointers(b"".join(snippet_bytes), suffix_lengths, length)[windows]
    occurrences = np.bincount(
        pointers, snippets["copies"].to_numpy()[snippet_ids[windows]]
    )
    duplicates = windows[occurrences[pointers] > 1]
    # Adding the snippet id leaves a gap between snippets even when windows are a single byte.
    run_starts = np.flatnonzero(
        np.diff(duplicates + snippet_ids[duplicates], prepend=-2) > 1
    )
    row_indices = snippet_ids[duplicates[run_starts]]
    offsets = (
        snippets["base"].to_numpy()[row_indices]
        + sizes[row_indices]
        - suffix_lengths[duplicates[run_starts]]
    )
    key_columns = [snippets[name].take(row_indices) for name in DOCUMENT_KEY]
    return [*key_columns, offsets, np.diff(run_starts, append=len(duplicates))]


def _remove_spans(length: int, batches: tasks.Batches) -> Iterator[tuple]:
    for doc_id, data, starts, counts in tasks.records(batches):
        bounds: list[int] = []
        for start, n_windows in zip(starts or (), counts or (), strict=True):
            end = start + n_windows + length - 1
            if bounds and start <= bounds[-1]:
                bounds[-1] = max(bounds[-1], end)
            else:
                bounds += [start, end]
        spans = list(pairwise([0, *bounds, len(data)]))
        yield doc_id, len(data), spans[1::2], b"".join(data[a:b] for a, b in spans[::2])
