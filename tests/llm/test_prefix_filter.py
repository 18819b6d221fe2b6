"""Test prefix filter families (candidate groups) against exact pairwise Jaccard similarity."""

import random
from itertools import combinations

import pytest

from hoopframe.llm.prefix_filter import set_families
from hoopframe.sources.scratch import create_small_dataframe


def collect_set_families(spark, rows, percent):
    sets_df = create_small_dataframe(spark, list(rows), "id long, shingles array<long>")
    return dict(set_families(sets_df, percent).collect())


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_similar_sets_are_assigned_to_same_family(spark, percent):
    rng = random.Random(percent)
    pools = [range(100 * i, 100 * i + rng.randint(4, 24)) for i in range(200)]
    sets = [
        rng.sample(pool, rng.randint(len(pool) // 2, len(pool))) for pool in pools * 3
    ]
    family_by_id = collect_set_families(spark, enumerate(sets), percent)
    similar_pairs = [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(map(set, sets)), 2)
        if 100 * len(left & right) >= percent * len(left | right)
    ]
    assert len(similar_pairs) > 10
    assert all(family_by_id[a] == family_by_id[b] for a, b in similar_pairs)


def test_sets_with_shared_template_are_grouped_only_if_threshold_is_met(spark):
    def make_templated_set(set_id, n_unique):
        return [*range(80), *range(100 * set_id, 100 * set_id + n_unique)]

    # Sharing 80 of 100 shingles is exactly at the 80% threshold; 80 of 101 is below it.
    rows = [(1, make_templated_set(1, 10)), (2, make_templated_set(2, 10))]
    rows += [
        (set_id, make_templated_set(set_id, 11 + set_id % 30))
        for set_id in range(3, 100)
    ]
    rows += [
        (100, make_templated_set(50, 30)),
        (101, []),
        (102, None),
        (103, [-1]),
        (103, [-1]),
    ]
    assert collect_set_families(spark, rows, 80) == {1: 1, 2: 1, 50: 50, 100: 50}


def test_empty_input_returns_no_rows(spark):
    assert collect_set_families(spark, [], 80) == {}
