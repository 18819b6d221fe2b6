"""Test MinHash near-duplicate detection against exact pairwise Jaccard similarity."""

import random
from collections import Counter
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pytest

from hoopframe.llm import queries, queries_sql
from hoopframe.llm.minhash import MinHash, drop_near_duplicates, near_duplicates
from hoopframe.llm.prefix_filter import set_families
from tests.compare import assert_same_table
from tests.llm.corpora import make_documents, generate_text, run_sql, save_table


def apply_random_edits(text, n_edits, seed):
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


@pytest.mark.parametrize("chunk_errors", [0, 1, 2])
@pytest.mark.parametrize("percent", [80, 85])
def test_signatures_within_max_distance_always_share_a_bucket(percent, chunk_errors):
    minhash = MinHash(percent, chunk_errors=chunk_errors)
    rng = np.random.default_rng(0)
    originals = rng.integers(2**16, size=(200, minhash.n_hashes), dtype=np.uint16)
    perturbed = originals.copy()
    for signature in perturbed:
        # Worst case: as many chunks as possible exceed the allowed mismatches by one.
        flip_positions = [
            rng.permutation(chunk)[: chunk_errors + 1] for chunk in minhash.chunks
        ]
        signature[rng.permutation(flip_positions).ravel()[: minhash.max_distance]] ^= 1
    assert ((originals != perturbed).sum(axis=1) == minhash.max_distance).all()
    keys = [
        minhash.bucket_keys(signatures, chunk_errors)
        for signatures in (originals, perturbed)
    ]
    assert (keys[0] == keys[1]).any(axis=1).all()
    assert len(np.unique(keys[0])) == keys[0].size


def test_signature_match_rate_estimates_jaccard_similarity():
    minhash, z_scores = MinHash(), []
    for seed in range(300):
        text = generate_text(random.Random(seed).choice([40, 400, 3000]), seed)
        texts = (text, apply_random_edits(text, len(text.split()) // 40, seed))
        a, b = (minhash.shingles(version.encode()) for version in texts)
        jaccard = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
        match_rate = (minhash.signature(a) == minhash.signature(b)).mean()
        z_scores.append((match_rate - jaccard) / np.sqrt(jaccard * (1 - jaccard) / 128))
    assert abs(np.mean(z_scores)) < 0.2 and 0.85 < np.std(z_scores) < 1.15


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    expected = run_sql(queries_sql.NEAR_DUPLICATE_GROUPS, sample_dir, "documents")
    assert_same_table(
        queries.near_duplicate_groups(spark, sample_dir).toArrow(), expected
    )


def test_edge_cases_and_skewed_group_near_threshold_match_reference_sql(
    spark, tmp_path
):
    numbered_words = [f"w{i}" for i in range(24)]
    long_text = generate_text(20_000, 2)
    texts = [
        None,
        "",
        " \n",
        "One two",
        "one\tTWO ",
        "É",
        "é",
        "a " * 50,
        "a " * 5,
        "a a a a",
    ]
    # Sharing 17 of 20 shingles is exactly at the 85% threshold; 14 of 17 is below it.
    texts += [" ".join(numbered_words[:n_words]) for n_words in (24, 21, 18)]
    texts += [
        long_text,
        apply_random_edits(long_text, 20, 1),
        long_text[:20_000] + generate_text(17_000, 3),
    ]
    texts += [
        apply_random_edits(generate_text(150, 4), 1 + seed % 3, seed)
        for seed in range(60)
    ]
    docs_df = make_documents(spark, enumerate(texts, start=-5))
    data_dir = save_table(docs_df, tmp_path, "documents")
    expected = run_sql(queries_sql.NEAR_DUPLICATE_GROUPS, data_dir, "documents")
    assert 20 < expected["kept"].to_pylist().count(False) < 60
    assert_same_table(
        near_duplicates(docs_df, MinHash(85, block_size=16)).toArrow(), expected
    )


def test_texts_with_shared_template_match_reference_sql(spark, tmp_path, monkeypatch):
    set_families_spy = Mock(wraps=set_families)
    monkeypatch.setattr("hoopframe.llm.minhash.set_families", set_families_spy)
    template = generate_text(200, 1)
    texts = [
        f"{template} {generate_text(15 + seed % 40, seed)}" for seed in range(2, 122)
    ]
    texts += [apply_random_edits(text, 1, seed) for seed, text in enumerate(texts[::4])]
    docs_df = make_documents(spark, enumerate(texts))
    data_dir = save_table(docs_df, tmp_path, "documents")
    expected = run_sql(queries_sql.NEAR_DUPLICATE_GROUPS, data_dir, "documents")
    assert 30 < expected["kept"].to_pylist().count(False) < 75
    assert_same_table(
        near_duplicates(docs_df, MinHash(85, block_size=16)).toArrow(), expected
    )
    assert set_families_spy.called


def test_keeps_one_id_per_group_and_preserves_schema(spark):
    text = generate_text(300, 1)
    rows = [
        (4, text),
        (2, apply_random_edits(text, 2, 1)),
        (2, apply_random_edits(text, 2, 1)),
        (None, text),
        (9, None),
    ]
    docs_df = make_documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == {
        2: 2,
        None: 1,
        9: 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(make_documents(spark, [])).count() == 0


def test_chunks_partition_signature_and_invalid_config_is_rejected():
    chunks = MinHash().chunks
    assert all(not set(a) & set(b) for a, b in combinations(chunks, 2))
    assert sum(map(len, chunks)) == 128
    with pytest.raises(ValueError, match="n_hashes"):
        MinHash(percent=5)
