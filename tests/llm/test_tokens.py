"""Tests for encoding, packing and token files, using full-text tokenization as the reference."""

import zlib
from collections import Counter, defaultdict
from math import ceil

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from hoopframe.llm import queries, tokens
from hoopframe.llm.packing import Packing, assemble_sequences, pack_documents
from hoopframe.llm.token_files import (
    TokenFileLayout,
    TokenFile,
    read_manifest,
    read_token_files,
    write_token_files,
)
from tests.llm.corpora import make_documents, generate_text, read_rows

EDGE_CASE_FRAGMENTS = [
    *"aB's 7.\t\n\r\x0b\x0c\x00\x1c\x85\xa0\u0301 Σİßé!ж学🏀",
    "<|endoftext|>",
    "'ll",
]
EDGE_CASE_ROWS = [
    (5, generate_text(3000, 1)),
    (-1, None),
    (2**62, ""),
    (3, '"!  \n'),
    (None, "no id"),
    (7, "twice over"),
    (7, "twice over"),
]


def unpack_token_ids(packed):
    return np.frombuffer(packed, "<u4").tolist()


def assert_contiguous_packing(chunks, capacity):
    sequences = defaultdict(list)
    for chunk in chunks:
        sequences[chunk.sequence_id].append((chunk.offset, chunk.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert (
            list(offsets) == [0, *np.cumsum(lengths)[:-1]] and sum(lengths) <= capacity
        )
    return len(sequences)


@pytest.mark.parametrize("file_name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_matches_reference_tokenizer(file_name, monkeypatch):
    monkeypatch.setattr(tokens, "SLICE_BYTES", 500)
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 200)
    rng = np.random.default_rng(0)
    samples = [
        rng.integers(len(EDGE_CASE_FRAGMENTS), size=rng.integers(12))
        for _ in range(2000)
    ]
    texts = [
        None,
        "",
        *("".join(EDGE_CASE_FRAGMENTS[n] for n in sample) for sample in samples),
    ]
    vocabulary = tokens.Vocabulary.load(file_name)
    actual = []
    for _, ids, lengths in vocabulary.encode(
        iter([pa.record_batch({"text": texts})]), end_id=9
    ):
        actual += [part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])]
    expected = vocabulary.tokenizer().encode_batch(
        [t or "" for t in texts], add_special_tokens=False
    )
    assert actual == [[*encoding.ids, 9] for encoding in expected]


def test_unset_tokenizer_dir_raises(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        tokens.Vocabulary.load("any.json")


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=40))
def test_best_fit_matches_linear_search_reference(lengths):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max((load for load in bin_loads if load + length <= 20), default=0)
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    bins, _, _ = Packing(capacity=20).best_fit(np.array(lengths))
    assert sorted(filter(None, np.bincount(bins, lengths))) == sorted(bin_loads)


def test_edge_case_documents_round_trip_through_packed_sequences(
    spark, vocabulary, encode
):
    rows = [*EDGE_CASE_ROWS, (8, "a " * 63), (9, "a " * 64)]
    packed_df = pack_documents(
        make_documents(spark, rows), vocabulary, 0, Packing(capacity=64)
    )
    chunks = packed_df.collect()
    assert_contiguous_packing(chunks, 64)
    sequences = {
        row.sequence_id: unpack_token_ids(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    actual = Counter(
        (
            c.doc_id,
            c.piece,
            c.start,
            *sequences[c.sequence_id][c.offset : c.offset + c.length],
        )
        for c in chunks
    )
    encoded = [(doc_id, [*encode(text), 0]) for doc_id, text in rows]
    assert actual == Counter(
        (doc_id, start // 64, start, *ids[start : start + 64])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 64)
    )


def test_tree_merge_combines_underfilled_bins_across_partitions(spark, vocabulary):
    docs_df = spark.range(12, numPartitions=12).selectExpr(
        "id AS doc_id", "'a a a' AS text"
    )
    chunks = pack_documents(
        docs_df, vocabulary, 0, Packing(capacity=48, fan_in=2)
    ).collect()
    assert len(chunks) == 12 and assert_contiguous_packing(chunks, 48) == 1


def test_bins_over_open_bin_limit_are_still_emitted(spark, vocabulary):
    docs_df = spark.range(20, numPartitions=2).selectExpr(
        "id AS doc_id", "'a a a a a' AS text"
    )
    chunks = pack_documents(
        docs_df, vocabulary, 0, Packing(capacity=10, most_open=1)
    ).collect()
    assert len(chunks) == assert_contiguous_packing(chunks, 10) == 20


def test_sample_corpus_packing_is_near_optimal(spark, sample_dir, encode):
    chunks = queries.packed_pieces(spark, sample_dir).collect()
    ids = {
        row["doc_id"]: [*encode(row["text"]), 0]
        for row in read_rows(sample_dir, "documents")
    }
    assert sum(chunk.length for chunk in chunks) == (
        total_tokens := sum(map(len, ids.values()))
    )
    for chunk in chunks:
        expected_ids = np.array(
            ids[chunk.doc_id][chunk.start : chunk.start + 2048], "<u4"
        )
        assert (chunk.length, chunk.ids_crc32) == (
            len(expected_ids),
            zlib.crc32(expected_ids),
        )
    assert assert_contiguous_packing(chunks, 2048) <= ceil(1.005 * total_tokens / 2048)


def test_token_files_round_trip_edge_cases_and_support_random_access(
    spark, vocabulary, encode, tmp_path, uncoalesced
):
    docs_df = make_documents(spark, EDGE_CASE_ROWS)
    output_dir = str(tmp_path / "with space")
    write_token_files(
        docs_df,
        output_dir,
        vocabulary,
        1,
        TokenFileLayout(sequence_length=16, batch_sequences=4),
    )
    sorted_rows = sorted(EDGE_CASE_ROWS, key=lambda row: (row[0] is not None, row[0]))
    expected = [(doc_id, [*encode(text), 1]) for doc_id, text in sorted_rows]
    stored = read_token_files(spark, output_dir).orderBy("start").collect()
    assert [(row.doc_id, unpack_token_ids(row.ids)) for row in stored] == expected
    assert [row.start for row in stored] == [
        0,
        *np.cumsum([row.n_tokens for row in stored])[:-1],
    ]

    file_names = [row.file for row in read_manifest(spark, output_dir).collect()]
    unpadded_ids = []
    assert len(file_names) > 1
    for file_name in sorted(file_names):
        sequences = TokenFile(f"{output_dir}/{file_name}")
        allocated_before = pa.total_allocated_bytes()
        views = [sequences[index] for index in reversed(range(len(sequences)))]
        assert pa.total_allocated_bytes() <= allocated_before
        for ids, mask in reversed(views):
            assert len(ids) == len(mask) == 16
            unpadded_ids += ids.filter(mask).to_pylist()
    assert unpadded_ids == [token for _, ids in expected for token in ids]
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs_df, output_dir, vocabulary, 1)


def test_preserves_token_ids_wider_than_16_bits(spark, vocabulary, tmp_path):
    write_token_files(
        make_documents(spark, [(1, None)]), tmp_path.as_uri(), vocabulary, 70_000
    )
    assert unpack_token_ids(read_token_files(spark, tmp_path.as_uri()).first().ids) == [
        70_000
    ]


def test_sample_corpus_token_files_match_reference(spark, sample_dir, encode):
    expected, start = [], 0
    for row in sorted(
        read_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = np.array([*encode(row["text"]), 1], "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(queries.token_file_digests(spark, sample_dir).collect()) == expected


def test_empty_input_produces_no_chunks_or_token_rows(spark, vocabulary, tmp_path):
    empty_df = make_documents(spark, [])
    assert pack_documents(empty_df, vocabulary, 0).count() == 0
    write_token_files(empty_df, str(tmp_path), vocabulary, 1)
    assert read_token_files(spark, str(tmp_path)).count() == 0
