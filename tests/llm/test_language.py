"""Test language identification using held-out accuracy and exhaustive path search.

The languages are synthetic, each generated from a few syllables.
"""

from itertools import pairwise, product

import numpy as np
import pytest
from pytest import approx

from hoopframe.llm import language, queries
from hoopframe.llm.language import (
    LanguageModel,
    identify_languages,
    filter_by_language_score,
)
from hoopframe.llm.viterbi import viterbi_decode
from hoopframe.llm.words import Words
from tests.compare import assert_same_rows, by_key
from tests.llm.corpora import make_documents, generate_text, read_rows, save_table

SYLLABLES = {
    "north": "th ing er sh wh ea ly nd",
    "south": "ción os ña que do ar ll ez",
    "west": "eau oi qué ré ier ç aux è",
    "east": "ра то ни ко ва же ст ли",
}


def generate_language_text(lang, n_words, seed=0):
    return generate_text(n_words, seed, SYLLABLES[lang])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_language_text(lang, 500, seed), lang)
        for lang in SYLLABLES
        for seed in range(1, 5)
    ]
    rows += [
        (9, generate_language_text("north", 50), "north"),
        (9, None, "south"),
        (9, "ignored words", None),
    ]
    return LanguageModel.fit(make_documents(spark, rows))


def test_viterbi_matches_exhaustive_search():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 6, 1, 6, 2, 0, 5] * 5)
    scores = rng.normal(size=(3, lengths.sum()))
    labels = viterbi_decode(scores, lengths, penalty=0.7)
    for start, end in pairwise([0, *np.cumsum(lengths)]):

        def score_path(path, sequence_scores=scores[:, start:end]):
            n_switches = sum(a != b for a, b in pairwise(path))
            return (
                sum(
                    sequence_scores[label, position]
                    for position, label in enumerate(path)
                )
                - 0.7 * n_switches
            )

        best_score = max(map(score_path, product(range(3), repeat=end - start)))
        assert score_path(labels[start:end]) == approx(best_score)


def test_words_split_at_script_boundaries_and_keep_combining_marks():
    texts = ["1 abcжз, e\u0301!", "", "\u0301", "हिन्दी 学院"]
    words = Words(texts)
    actual = [
        texts[i][start : start + length]
        for i, start, length in zip(words.text, words.start, words.length)
    ]
    assert actual == ["abc", "жз", "e\u0301", "हिन्दी", "学院"]


def test_splits_mixed_text_into_spans_ignoring_isolated_foreign_word(spark, model):
    parts = [
        f"{generate_language_text('north', 40)} os {generate_language_text('north', 40)}",
        generate_language_text("south", 30),
        generate_language_text("east", 1),
    ]
    text = "🏀 " + ". ".join(parts)
    row = identify_languages(make_documents(spark, [(1, text)]), model).first()
    assert [(text[span.start : span.end], span.lang) for span in row.spans] == list(
        zip(parts, ["north", "south", "east"])
    )
    letter_counts = [sum(map(str.isalpha, part)) for part in parts]
    assert (row.lang_pred, row.score) == (
        "north",
        approx(letter_counts[0] / sum(letter_counts)),
    )


def test_handles_edge_case_texts_and_filters_out_low_scores(spark, model):
    mixed_text = " ".join(generate_language_text(lang, 50) for lang in SYLLABLES)
    long_text = f"{generate_language_text('north', 5000)} {generate_language_text('west', 30_000)}"
    texts = [
        None,
        "",
        "12 + 3 🏀",
        "学院",
        mixed_text,
        long_text,
        generate_language_text("south", 9).upper(),
    ]
    docs_df = make_documents(
        spark, [*enumerate(texts), (None, generate_language_text("east", 3), "north")]
    )
    predictions = by_key(identify_languages(docs_df, model), "doc_id")
    assert [
        (predictions[i].lang_pred, predictions[i].score, predictions[i].spans)
        for i in range(4)
    ] == [
        *[("und", 0, [])] * 3,
        ("north", 0, [(0, 2, "und")]),
    ]
    assert [predictions[i].lang_pred for i in (5, 6, None)] == ["west", "south", "east"]
    filtered_df = filter_by_language_score(docs_df.union(docs_df), model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert sorted(row.doc_id or 0 for row in filtered_df.collect()) == [
        0,
        0,
        5,
        5,
        6,
        6,
    ]


def test_identifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    predictions_df = queries.document_languages(spark, sample_dir)
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")
    }
    held_out = predictions_df.filter("held_out").collect()
    assert 0.2 < len(held_out) / len(true_labels) < 0.3
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out]) >= 0.98
    )
    assert all(0 <= row.score <= 1 for row in held_out)

    relabelled_df = queries.read_documents(spark, sample_dir).selectExpr(
        "doc_id", "text", "if(crc32(string(doc_id)) % 4 = 2, 'hidden', lang) AS lang"
    )
    relabelled_dir = save_table(relabelled_df, tmp_path, "documents")
    assert_same_rows(queries.document_languages(spark, relabelled_dir), predictions_df)


def test_handles_empty_input_and_empty_training_set(spark, model):
    empty_df = make_documents(spark, [])
    assert identify_languages(empty_df, model).count() == 0
    row = identify_languages(
        make_documents(spark, [(1, "words")]), LanguageModel.fit(empty_df)
    ).first()
    assert (row.lang_pred, row.score) == ("und", 0)


def test_fit_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        LanguageModel.fit(make_documents(spark, [(1, "word", lang) for lang in "abc"]))
