"""Tests for duplicate substring removal against a brute-force sliding-window reference."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter

from hoopframe.llm import queries
from hoopframe.llm.suffix_array import bucket_pointers
from hoopframe.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm.corpora import make_documents, generate_text, read_rows, save_table


def compute_expected_dedup(rows, length):
    """Yield each document's ID, size in bytes, removed spans and retained bytes."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    hashes = [
        np.array(
            [hash(data[s : s + length]) for s in range(len(data) - length + 1)],
            np.int64,
        )
        for _, data in texts
    ]
    _, inverse, counts = np.unique(
        np.concatenate(hashes), return_inverse=True, return_counts=True
    )
    duplicate_masks = np.split(
        counts[inverse] > 1, np.cumsum([len(part) for part in hashes])[:-1]
    )
    for (doc_id, data), is_duplicate in zip(texts, duplicate_masks):
        is_removed = np.zeros(len(data), bool)
        for start in np.flatnonzero(is_duplicate):
            is_removed[start : start + length] = True
        boundaries = np.flatnonzero(
            np.diff(is_removed, prepend=False, append=False)
        ).tolist()
        retained = np.frombuffer(data, np.uint8)[~is_removed].tobytes()
        yield doc_id, len(data), tuple(zip(boundaries[::2], boundaries[1::2])), retained


def assert_matches_reference(spark, rows, length, **options):
    result = remove_duplicate_substrings(
        make_documents(spark, rows), length, **options
    ).collect()
    actual = [
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.removed)), bytes(r.kept))
        for r in result
    ]
    assert Counter(actual) == Counter(compute_expected_dedup(rows, length))


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("ab\0", min_size=1, max_size=60), min_size=1), st.integers(1, 40)
)
def test_bucket_pointers_order_suffixes_by_prefix(texts, depth):
    texts = [*texts, texts[0] * 3]
    data = "".join(texts).encode()
    suffix_lengths = np.concatenate([np.arange(len(text), 0, -1) for text in texts])
    starts = np.flatnonzero(suffix_lengths >= depth)
    windows = [data[start : start + depth] for start in starts]
    ranks = np.unique_inverse(
        bucket_pointers(data, suffix_lengths, depth)[starts]
    ).inverse_indices
    assert ranks.tolist() == list(map(sorted(set(windows)).index, windows))


def test_handles_edge_case_rows_and_duplicates_at_length_threshold(spark):
    passage, other_passage, split_passage = (
        generate_text(200, seed)[:400] for seed in (1, 2, 3)
    )
    rows = [
        (1, None),
        (2, ""),
        (3, f"<{passage}>"),
        (4, f"({passage})"),
        (5, f"<{other_passage[:399]}>"),
        (6, f"({other_passage[:399]})"),
        (7, "x" * 400),
        (8, "y" * 401),
        (9, "é学" * 500),
        (10, split_passage),
        (11, split_passage[:200]),
        (12, split_passage[200:]),
        *[(13, generate_text(90, 4))] * 2,
        (13, generate_text(90, 5)),
        (None, f"{passage}{generate_text(70, 6)}{passage}"),
        (14, generate_text(40_000, 7) + generate_text(11_000, 7)[60_000:]),
    ]
    assert_matches_reference(spark, rows, 400)


@pytest.mark.parametrize("length", [1, 50])
def test_skewed_buckets_are_split_without_missing_duplicates(spark, length):
    rng = random.Random(length)
    passage = generate_text(12, 1)[:70]

    def generate_padding():
        return "".join(rng.choices("ab", k=rng.randrange(40)))

    substrings = [
        passage[rng.randrange(15) : rng.randrange(45, 70)] for _ in range(150)
    ]
    rows = [
        *enumerate(
            generate_padding() + text + generate_padding() for text in substrings
        ),
        (-1, "aZb"),
    ]
    assert_matches_reference(spark, rows, length, bucket_runs=2)


@pytest.mark.parametrize(("bucket_runs", "n_tables"), [(1024, 2), (2, 6)])
def test_writes_expected_table_count_and_leaks_no_cached_rdds(
    spark, monkeypatch, bucket_runs, n_tables
):
    written_paths = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, path, *args, **kwargs):
        written_paths.append(path)
        original_write(writer, path, *args, **kwargs)

    def get_cached_rdd_ids():
        return set(spark.sparkContext._jsc.getPersistentRDDs())

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    cached_before = get_cached_rdd_ids()
    passage = generate_text(100, 0)
    rows = [
        (n, f"{generate_text(60, n)} {passage} {generate_text(60, 100 + n)}")
        for n in range(1, 30)
    ]
    assert_matches_reference(spark, rows, 400, bucket_runs=bucket_runs)
    assert len(written_paths) == n_tables
    assert get_cached_rdd_ids() <= cached_before


def test_sample_corpus_matches_reference(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in compute_expected_dedup(rows, 400)
    ]
    assert sorted(queries.repeated_passages(spark, sample_dir).collect()) == sorted(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(make_documents(spark, [])).count() == 0


def test_length_threshold_counts_bytes_not_words(spark, tmp_path):
    long, short = (
        " ".join(f"{stem}{n:02}" for n in range(60)) for stem in ("longer", "s")
    )
    texts = [
        f"<{long}>",
        f"({long})",
        f"<{short}>",
        f"({short})",
        generate_text(200, 8),
    ]
    data_dir = save_table(
        make_documents(spark, enumerate(texts)), tmp_path, "documents"
    )
    actual = sorted(queries.repeated_passages(spark, data_dir).collect())
    assert len(short) < 400 <= len(long)
    assert [row.n_bytes for row in actual] == list(map(len, texts))
    assert [row.n_removed for row in actual] == [len(long), len(long), 0, 0, 0]
