"""Test the five-stage corpus pipeline end to end on synthetic documents with injected duplicates."""

from collections import Counter

import corpus_pipeline
from hoopframe.sources.scratch import materialize
from tests.llm.corpora import make_documents, generate_text, save_table


def test_each_stage_processes_previous_stage_output(spark, encode):
    texts = {doc_id: generate_text(200, doc_id) for doc_id in range(30)}
    texts |= {40: None, 41: "", 42: "1234 !!!", None: "ka ro mi"}
    texts |= {50: texts[1], 51: texts[2] + " ka"}
    rows = [
        (doc_id, text, "xx" if doc_id else None, "ab"[(doc_id or 0) % 2])
        for doc_id, text in texts.items()
    ]
    docs_df = input_df = make_documents(spark, rows + rows[:3])
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, ""))
        assert docs_df.dtypes == input_df.dtypes
        ids_by_stage[name] = Counter(row.doc_id for row in docs_df.collect())

    assert ids_by_stage["language_id"].keys() == texts.keys() - {40, 41, 42}
    assert ids_by_stage["exact_dedup"] == Counter(
        ids_by_stage["language_id"].keys() - {1}
    )
    assert ids_by_stage["near_dedup"] == Counter(
        ids_by_stage["exact_dedup"].keys() - {51}
    )
    assert ids_by_stage["source_mix"].keys() < ids_by_stage["near_dedup"].keys()
    assert sum(
        n for doc_id, n in ids_by_stage["source_mix"].items() if doc_id and doc_id % 2
    ) in (20, 21)

    token_counts = Counter()
    for chunk in corpus_pipeline.best_fit_packing(spark, docs_df, "").collect():
        token_counts[chunk.doc_id] += chunk.length
    assert token_counts == {
        i: n * (len(encode(texts[i])) + 1)
        for i, n in ids_by_stage["source_mix"].items()
    }


def test_packs_corpus_without_language_or_source_labels(
    spark, encode, tmp_path, reports
):
    texts = {
        1: generate_text(40_000, 1),
        2: generate_text(3, 2),
        3: generate_text(300, 3),
    }
    rows = [
        *texts.items(),
        (0, texts[1]),
        (4, texts[1] + " ka"),
        (5, "1234"),
        (6, None),
    ]
    data_dir = save_table(make_documents(spark, rows), tmp_path, "documents")
    token_counts = Counter()
    for chunk in corpus_pipeline.run(spark, data_dir).collect():
        token_counts[chunk.doc_id] += chunk.length
    assert token_counts == {
        doc_id: len(encode(text)) + 1 for doc_id, text in texts.items()
    }
    assert "No language was learned" in reports.text


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    data_dir = save_table(make_documents(spark, []), tmp_path, "documents")
    assert corpus_pipeline.run(spark, data_dir).count() == 0
