"""Test connected components and linking in groups of any size against all-pairs comparison."""

import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa

from hoopframe.llm import tasks
from hoopframe.llm.components import connected_components
from hoopframe.llm.linking import link_groups
from hoopframe.sources.scratch import materialize, create_small_dataframe
from tests.llm.corpora import find_min_reachable_ids

MEMBERS_SCHEMA = "group long, id long, weight long, place double"


def test_finds_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [*pairwise(rng.sample(range(100), 100)), (7, 7), (500, 500)]
    edges += [(199, leaf) for leaf in range(100, 199)] * 2
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    actual = connected_components(
        create_small_dataframe(spark, edges, "id long, root long")
    ).collect()
    expected = find_min_reachable_ids(range(501), edges)
    assert sorted(actual) == [
        (node, root) for node, root in expected.items() if node != root
    ]


def test_reassembles_groups_that_span_batches():
    keys_by_batch = [[1, 1], [1], [1, 2, 3, 3], [3], [4], [5, 6]]
    actual = tasks.groups(
        (pa.record_batch({"key": keys}) for keys in keys_by_batch), ["key"]
    )
    assert [group["key"].to_pylist() for group in actual] == [
        [1] * 4,
        [2],
        [3] * 3,
        [4],
        [5],
        [6],
    ]


def test_multi_block_groups_preserve_connectivity(spark):
    def make_distance_predicate(batch):
        positions = batch["place"].to_numpy()
        return (
            lambda row_idx, candidate_indices: np.abs(
                positions[candidate_indices] - positions[row_idx]
            )
            <= 1
        )

    rng = random.Random(2)
    max_position_by_group = {0: 300, 1: 3, 2: 40}
    rows = [
        (i % 3, i, rng.randint(1, 3), rng.uniform(0, max_position_by_group[i % 3]))
        for i in range(450)
    ]
    rows += [(1, 450, 1, 50.0), (1, 451, 99, 50.5)]
    rows += [(3, 0, 1, 0.0), (3, 451, 1, 0.5), (4, 9, 1, 0.0)]
    known_edges = [(node, node + 30) for node in range(30)]
    members_df = create_small_dataframe(spark, rows, MEMBERS_SCHEMA).selectExpr(
        "*", "if(id < 30, id + 30, id) cluster"
    )
    actual = link_groups(materialize(members_df), make_distance_predicate, 40).collect()
    same_group_pairs = [(a, b) for a, b in combinations(rows, 2) if a[0] == b[0]]
    expected = [(a[1], b[1]) for a, b in same_group_pairs if abs(a[3] - b[3]) <= 1]
    assert find_min_reachable_ids(
        range(452), actual + known_edges
    ) == find_min_reachable_ids(range(452), expected + known_edges)


def test_large_group_of_near_duplicates_needs_linear_comparisons(spark):
    comparisons = spark.sparkContext.accumulator(0)

    def make_match_all_predicate(batch):
        assert len(batch) < 200

        def is_linked(row_idx, candidate_indices):
            comparisons.add(len(candidate_indices))
            return np.ones(len(candidate_indices), bool)

        return is_linked

    members_df = spark.range(5000).selectExpr(
        "0L AS group", "id", "id AS cluster", "1 AS weight"
    )
    edges = link_groups(members_df, make_match_all_predicate, 100).collect()
    assert len({node for edge in edges for node in edge}) == 5000
    assert comparisons.value < 2 * 5000


def test_large_sparse_group_needs_linear_comparisons_when_partitioned(spark):
    comparisons = spark.sparkContext.accumulator(0)

    def make_same_pair_predicate(batch):
        pair_ids = batch["id"].to_numpy() // 2

        def is_linked(row_idx, candidate_indices):
            comparisons.add(len(candidate_indices))
            return (pair_ids[candidate_indices] == pair_ids[row_idx]) & (
                pair_ids[row_idx] < 1000
            )

        return is_linked

    def assign_families(ids_df):
        return ids_df.filter("id < 3000").selectExpr("id", "id div 10 AS family")

    members_df = spark.range(5000).selectExpr(
        "0L AS group", "id", "id AS cluster", "1 AS weight"
    )
    edges = link_groups(
        members_df, make_same_pair_predicate, 100, assign_families
    ).collect()
    assert {tuple(sorted(edge)) for edge in edges} == {
        (i, i + 1) for i in range(0, 2000, 2)
    }
    assert comparisons.value < 100 * 5000
