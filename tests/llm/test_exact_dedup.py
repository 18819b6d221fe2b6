"""Test exact deduplication against a group-by on the full text."""

from collections import Counter

from hoopframe.llm import queries, queries_sql, sieve
from hoopframe.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tests.compare import assert_same_table
from tests.llm.corpora import make_documents, generate_text, run_sql

LONG_TEXT = generate_text(100_000, 1)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, LONG_TEXT + "a"),
    (4, LONG_TEXT + "b"),
    (5, LONG_TEXT + "a"),
    (6, "Same"),
    (7, "same"),
    (7, "same"),
    (None, "same"),
    (None, "alone"),
]


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    expected = run_sql(queries_sql.EXACT_DUPLICATE_GROUPS, sample_dir, "documents")
    assert_same_table(
        queries.exact_duplicate_groups(spark, sample_dir).toArrow(), expected
    )


def test_marks_edge_case_duplicates_without_python_udfs(spark, capsys):
    marked_df = mark_exact_duplicates(make_documents(spark, EDGE_CASE_ROWS))
    assert Counter(
        marked_df.select("doc_id", "keep_id", "group_size", "kept").collect()
    ) == {
        (1, 2, 2, False): 1,
        (2, 2, 2, True): 1,
        (3, 5, 2, False): 1,
        (4, 4, 1, True): 1,
        (5, 5, 2, True): 1,
        (6, 6, 1, True): 1,
        (7, 7, 3, True): 2,
        (None, 7, 3, False): 1,
        (None, None, 1, True): 1,
    }
    marked_df.explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "InArrow" not in plan


def test_keeps_one_row_per_text_with_undersized_bitmap(spark, monkeypatch):
    monkeypatch.setattr(sieve, "BITMAP_WORDS", 1)
    unique_rows = [(doc_id, str(doc_id)) for doc_id in range(100, 400)]
    docs_df = make_documents(spark, EDGE_CASE_ROWS + unique_rows)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    actual = Counter(row.doc_id for row in deduplicated_df.collect())
    assert actual == Counter([2, 4, 5, 6, 7, None, *range(100, 400)])


def test_bitmap_filter_excludes_rows_that_cannot_match(spark):
    candidates_df, unmatched_df = sieve.split_by_bitmap_filter(
        spark.range(10_000), spark.range(0, 10_000, 100), ["id"]
    )
    candidate_ids = {row.id for row in candidates_df.collect()}
    assert candidate_ids >= set(range(0, 10_000, 100)) and len(candidate_ids) < 110
    assert unmatched_df.count() == 10_000 - len(candidate_ids)


def test_empty_input_returns_no_rows(spark):
    empty_df = make_documents(spark, [])
    assert (
        mark_exact_duplicates(empty_df).count()
        == drop_exact_duplicates(empty_df).count()
        == 0
    )
