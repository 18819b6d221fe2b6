"""Test source mixing against reference targets computed one source at a time."""

import re
from collections import Counter, defaultdict
from math import ceil, floor

from pytest import approx

from hoopframe.llm import queries
from hoopframe.llm.mixing import mix_sources, named_weights, plan_mix, cyclic_weights
from tests.llm.corpora import make_documents, read_rows


def compute_expected_targets(source_sizes):
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    targets, remaining_words = {}, sum(source_sizes.values())
    while True:
        allocations = {
            s: remaining_words * weight / sum(weights.values())
            for s, weight in weights.items()
        }
        sources_over_cap = [
            source
            for source, allocation in allocations.items()
            if allocation > 3 * source_sizes[source]
        ]
        if not sources_over_cap:
            return targets | allocations
        targets[sources_over_cap[0]] = 3 * source_sizes[sources_over_cap[0]]
        remaining_words -= targets[sources_over_cap[0]]
        del weights[sources_over_cap[0]]


def assert_meets_targets(plan, rows):
    doc_sizes = {
        doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        for doc_id, text, _ in rows
    }
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(doc_sizes.items())
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
    source_sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in compute_expected_targets(source_sizes).items():
        source_rows, sampling_rate = rows_by_source[source], target / max(
            source_sizes[source], 1
        )
        assert all(
            (row.source_size, row.target) == (source_sizes[source], approx(target))
            for row in source_rows
        )
        assert all(
            floor(sampling_rate) <= row.copies <= ceil(sampling_rate)
            for row in source_rows
            if row.size
        )
        sampled_words = sum(row.copies * row.size for row in source_rows)
        assert abs(sampled_words - target) <= max(row.size for row in source_rows)


def test_sample_corpus_meets_targets(spark, sample_dir):
    rows = [
        (r["doc_id"], r["text"], r["source"])
        for r in read_rows(sample_dir, "documents")
    ]
    assert_meets_targets(queries.source_mix(spark, sample_dir).collect(), rows)


def test_edge_case_sources_meet_targets_regardless_of_partitioning(spark, uncoalesced):
    rows = [(i, "word " * (i % 9), "hot") for i in range(400)]
    rows += [(400 + i, "a\xa0b c\td", None) for i in range(40)]
    rows += [
        (500, None, "Empty"),
        (501, "few words", "\uffff"),
        (None, "x " * 90, "🏀"),
    ]
    rows += [(502, "y " * 300, "")] * 2
    plans = [
        plan_mix(
            make_documents(
                spark,
                [(doc_id, text, None, source) for doc_id, text, source in rows],
                n_partitions,
            ),
            cyclic_weights([1, 2, 3]),
        ).collect()
        for n_partitions in (1, 5)
    ]
    assert Counter(plans[0]) == Counter(plans[1])
    assert_meets_targets(plans[0], rows)


def test_upsamples_and_downsamples_whole_rows_without_python_udfs(spark, capsys):
    rows = [(i, "two words", None, "abcd"[i % 4]) for i in range(40)]
    docs_df = make_documents(spark, [*rows, rows[0], (41, None, None, "a")])
    mixed_df = mix_sources(docs_df, named_weights({"a": 4, "b": 3, "c": 1}))
    assert mixed_df.dtypes == docs_df.dtypes
    sampled_rows = mixed_df.collect()
    assert Counter(row.source for row in sampled_rows) == {"a": 20, "b": 15, "c": 5}
    assert Counter(row.doc_id for row in sampled_rows)[0] == 2
    mixed_df.explain()
    assert not re.search("Python|InArrow", capsys.readouterr().out)


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(make_documents(spark, []), cyclic_weights([1])).count() == 0
