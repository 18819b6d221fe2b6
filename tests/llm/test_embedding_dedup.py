"""Test embedding deduplication against brute-force pairwise cosine similarity."""

from collections import Counter
from math import inf, nan

import numpy as np
import pytest

from hoopframe.llm import queries, queries_sql
from hoopframe.llm.embedding_dedup import (
    ProjectionSearch,
    embedding_duplicates,
    replicate_to_tiles,
    place_vectors,
)
from hoopframe.sources.scratch import create_small_dataframe
from tests.compare import assert_same_table
from tests.llm.corpora import (
    find_min_reachable_ids,
    run_sql,
    save_table,
    with_conflicting_columns,
)

VECTORS_SCHEMA = "vec_id long, embedding array<float>, label int"


def make_clustered_vectors(n_vectors, n_centroids):
    """Generate vectors around random centroids, with many pairs near 0.93 cosine similarity."""
    rng = np.random.default_rng(0)
    centroids = rng.standard_normal((n_centroids, 32))
    cluster_ids = rng.integers(n_centroids, size=n_vectors) * (
        rng.random(n_vectors) > 1 / 3
    )
    noise = rng.standard_normal((n_vectors, 32)) * rng.uniform(0.2, 0.4, (n_vectors, 1))
    return (
        (centroids[cluster_ids] + noise) * rng.uniform(0.1, 9, (n_vectors, 1))
    ).astype(np.float32)


def make_near_duplicate_vectors(n_duplicates, n_others):
    """Generate near-duplicates of one vector, plus other vectors at increasing distances from it."""
    rng = np.random.default_rng(2)
    centroid = rng.standard_normal(32)
    noise_scales = np.append(
        np.geomspace(0.15, 3, n_others), np.full(n_duplicates, 0.05)
    )
    return (
        centroid + rng.standard_normal((len(noise_scales), 32)) * noise_scales[:, None]
    ).astype(np.float32)


def test_candidates_include_pairs_at_threshold_with_few_false_positives():
    rng = np.random.default_rng(1)
    bases = np.linalg.qr(rng.standard_normal((2000, 64, 2))).Q
    query_vectors = bases[:, :, 0]
    orthogonal_vectors = bases[:, :, 1]
    target_vectors = 0.93 * query_vectors + np.sqrt(1 - 0.93**2) * orthogonal_vectors
    query_idx, target_idx = map(
        np.concatenate,
        zip(*ProjectionSearch().candidates(query_vectors, target_vectors)),
    )
    assert (query_idx == target_idx).sum() == 2000
    assert (query_idx != target_idx).sum() < 0.001 * 2000**2


@pytest.mark.parametrize(
    ("block_size", "is_cut"), [(2048, False), (100, False), (12, True)]
)
def test_finds_each_similar_pair_once_regardless_of_block_size(
    spark, block_size, is_cut
):
    search = ProjectionSearch(block_size=block_size)
    vectors = make_clustered_vectors(600, 60)
    assert (search.n_planes(len(vectors)) > 0) == is_cut
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    is_similar = unit_vectors @ unit_vectors.T >= 0.93
    roots = find_min_reachable_ids(range(600), np.argwhere(is_similar).tolist())
    rows = [(vec_id, vector.tolist(), 0) for vec_id, vector in enumerate(vectors)]
    actual = embedding_duplicates(
        create_small_dataframe(spark, rows, VECTORS_SCHEMA), search
    ).collect()
    assert sorted(actual) == [
        (i, is_similar[i].sum() - 1, roots[i], i == roots[i]) for i in roots
    ]


@pytest.mark.parametrize(("block_size", "n_others"), [(12, 100), (100, 0)])
def test_finds_all_similar_pairs_in_and_around_dense_cluster(
    spark, block_size, n_others
):
    vectors = make_near_duplicate_vectors(400, n_others)
    vectors = np.vstack([vectors, vectors[::7]])
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    is_similar = unit_vectors @ unit_vectors.T >= 0.93
    roots = find_min_reachable_ids(
        range(len(unit_vectors)), np.argwhere(is_similar).tolist()
    )
    rows = [(vec_id, vector.tolist(), 0) for vec_id, vector in enumerate(vectors)]
    search = ProjectionSearch(block_size=block_size)
    actual = embedding_duplicates(
        create_small_dataframe(spark, rows, VECTORS_SCHEMA), search
    ).collect()
    assert sorted(actual) == [
        (i, is_similar[i].sum() - 1, roots[i], i == roots[i]) for i in roots
    ]


def test_tile_row_count_scales_linearly_with_dense_cluster_size(spark):
    def count_tile_rows(n_duplicates):
        rows = [
            (i, vector.tolist(), 0)
            for i, vector in enumerate(make_near_duplicate_vectors(n_duplicates, 50))
        ]
        distinct_df = create_small_dataframe(spark, rows, VECTORS_SCHEMA).selectExpr(
            "*", "vec_id AS id", "1L AS copies"
        )
        return replicate_to_tiles(
            place_vectors(distinct_df, ProjectionSearch(block_size=100)), 100
        ).count()

    assert count_tile_rows(1600) <= 4 * count_tile_rows(400)


def test_all_pairs_in_clique_meet_threshold():
    angles = np.linspace(0, 2 * np.pi, 2000)
    unit_vectors = np.stack([np.cos(angles), np.sin(angles)], axis=1)
    cliques = ProjectionSearch().cliques(unit_vectors, unit_vectors[::37])
    assert cliques.min() == 0
    assert (
        0.93
        <= (unit_vectors @ unit_vectors.T)[cliques[:, None] == cliques].min()
        < 0.935
    )


def test_edge_case_and_sample_vectors_match_reference_sql(spark, sample_dir, tmp_path):
    edge_cases = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, nan],
        [inf, 1],
        [1, 2],
        [3e38, 3e38],
        [1e-40, 1e-40],
    ]
    pairs = [
        (vector, label) for vector in edge_cases for label in (1, 1, 2, None, None)
    ]
    pairs += [
        (vector.tolist(), i % 2)
        for i, vector in enumerate(make_clustered_vectors(80, 5))
    ]
    vectors_df = create_small_dataframe(
        spark, [(-i, *pair) for i, pair in enumerate(pairs)], VECTORS_SCHEMA
    )
    for data_dir in (
        save_table(with_conflicting_columns(vectors_df), tmp_path, "embeddings"),
        sample_dir,
    ):
        expected = run_sql(queries_sql.SIMILAR_EMBEDDINGS, data_dir, "embeddings")
        assert_same_table(
            queries.similar_embeddings(spark, data_dir).toArrow(), expected
        )


def test_links_duplicate_rows_but_not_null_ids(spark):
    rows = [(2, [1, 0], 0), (2, [1, 0], 0), (None, [1, 0], 0), (1, [1, 0.1], 0)]
    actual = embedding_duplicates(
        create_small_dataframe(spark, rows, VECTORS_SCHEMA)
    ).collect()
    assert Counter(actual) == {
        (2, 2, 1, False): 2,
        (None, 0, None, True): 1,
        (1, 2, 1, True): 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        embedding_duplicates(create_small_dataframe(spark, [], VECTORS_SCHEMA)).count()
        == 0
    )
