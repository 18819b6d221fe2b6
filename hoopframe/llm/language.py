"""Span-level language identification.

A word's script narrows its candidates to the languages that use that script. Each candidate
scores the word by its character n-grams, and Viterbi decoding with a language-switch penalty turns
the scores into spans. The predicted language is the one whose spans contain the most letters.
"""

import logging
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopframe.llm import tasks
from hoopframe.llm.viterbi import viterbi_decode
from hoopframe.llm.words import MAX_NGRAM_LENGTH, N_FEATURES, N_SCRIPTS, Words

UNDETERMINED = "und"
# The model takes 1 MiB per language and is shipped to every task, so the language count is capped.
MAX_LANGUAGES = 256
# A language is considered to use a script if at least this fraction of its letters are in it.
MIN_SCRIPT_SHARE = 0.01
UNSEEN_PROBABILITY = 1e-6
IMPOSSIBLE_SCORE = -1e4
SWITCH_PENALTY = 20.0

HASH_BATCH_SIZE = 1 << 16
# Size of one Viterbi batch, measured as bytes of text times the number of languages.
DECODE_BATCH_SIZE = 1 << 23

COUNTS_SCHEMA = pa.schema({"lang": pa.string(), "slot": pa.int64(), "n": pa.int64()})
SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64(), "lang": pa.string()})
PREDICTION_SCHEMA = pa.schema(
    {"lang_pred": pa.string(), "score": pa.float64(), "spans": pa.list_(SPAN_TYPE)}
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LanguageModel:
    """Character n-gram model for language identification.

    Attributes:
        languages: Language labels, in descending order of training document count.
        log_priors: The log of each language's fraction of the training documents.
        weights: The contribution to a word's score, indexed by language and hashed n-gram.
        writes: Boolean mask of the scripts each language uses, indexed by language and script.
    """

    languages: tuple[str, ...]
    log_priors: np.ndarray
    weights: np.ndarray
    writes: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> "LanguageModel":
        """Fit the model on the n-gram counts of all rows with a non-null ``text`` and ``lang``.

        Texts are not truncated or deduplicated. With no labelled rows, the only language is ``und``.

        Raises:
            ValueError: There are more than ``MAX_LANGUAGES`` languages.
        """
        labelled = docs.selectExpr("string(lang) AS lang", "text").dropna()
        lang_counts = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang")
        docs_per_lang = dict(lang_counts.limit(MAX_LANGUAGES + 1).collect()) or {
            UNDETERMINED: 1
        }
        if len(docs_per_lang) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
        partial_counts = tasks.map_to_columns(labelled, _count_ngrams, COUNTS_SCHEMA)
        totals = (
            partial_counts.groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow()
        )
        counts = np.zeros((len(docs_per_lang), N_FEATURES + N_SCRIPTS), np.float32)
        lang_indices = pc.index_in(
            totals["lang"], pa.array(list(docs_per_lang))
        ).to_numpy()
        counts[lang_indices, totals["slot"].to_numpy()] = totals["n"].to_numpy()
        frequencies = counts / np.maximum(
            counts[:, N_FEATURES:].sum(axis=1, keepdims=True), 1
        )
        return cls(
            languages=tuple(docs_per_lang),
            log_priors=np.log(
                np.array(list(docs_per_lang.values())) / sum(docs_per_lang.values())
            ),
            weights=np.log(frequencies[:, :N_FEATURES] + UNSEEN_PROBABILITY)
            / MAX_NGRAM_LENGTH,
            writes=frequencies[:, N_FEATURES:] >= MIN_SCRIPT_SHARE,
        )

    def score_words(self, words: Words) -> np.ndarray:
        """Return a language-by-word score matrix. Unknown scripts favour no language."""
        is_candidate = self.writes[:, words.script]
        scores = np.zeros(is_candidate.shape, np.float32)
        scores += is_candidate.any(axis=0) * IMPOSSIBLE_SCORE
        for lang_idx in np.flatnonzero(is_candidate.any(axis=1)):
            lang_scores = words.scores(self.weights[lang_idx])
            np.copyto(scores[lang_idx], lang_scores, where=is_candidate[lang_idx])
        scores[:, np.flatnonzero(np.diff(words.text, prepend=-1))] += self.log_priors[
            :, None
        ]
        return scores


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Add or replace the ``lang_pred``, ``score`` and ``spans`` columns.

    Only ``text`` is read, without truncation. Each span has ``start``, ``end`` (exclusive, in
    code points) and ``lang``. ``score`` is the fraction of letters that fall in ``lang_pred``
    spans, multiplied by the model's confidence that those spans are in that language.

    A text that is null or has no letters is ``und``, with score 0 and no spans. Words in a script
    unknown to the model form ``und`` spans. Ties go to the language with more training documents;
    a text with only such words gets the most frequent training language, with score 0. Duplicate
    rows get the same prediction, and empty input returns an empty result.

    Args:
        switch_penalty: The log-likelihood cost of switching language between words.
    """
    predictions = _with_predictions(
        docs.drop(*PREDICTION_SCHEMA.names), model, switch_penalty
    )
    return predictions.select("doc.*", *PREDICTION_SCHEMA.names)


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Return the rows with a language score of at least ``min_score``, with all columns unchanged.

    The default threshold keeps texts in two known languages, and drops texts with no letters, in
    unknown scripts or in a mix of many languages. If the model has learned no languages, it has no
    basis for rejecting a text with letters, so all such texts are kept and a warning is logged.
    """
    predictions = _with_predictions(docs, model, SWITCH_PENALTY)
    if not model.writes.any():
        log.warning("No language was learned; only texts without letters are dropped")
        return predictions.filter(F.size("spans") > 0).select("doc.*")
    return predictions.filter(F.col("score") >= min_score).select("doc.*")


def _with_predictions(
    docs: DataFrame, model: LanguageModel, penalty: float
) -> DataFrame:
    """Nest each row in a ``doc`` struct and append the prediction columns."""
    nested_docs = docs.select(F.struct("*").alias("doc"))
    schema = pa.schema([*tasks.arrow_schema(nested_docs), *PREDICTION_SCHEMA])
    return tasks.map_to_columns(
        nested_docs, partial(_predict_batches, model, penalty), schema
    )


def _iter_word_batches(batch: pa.RecordBatch) -> Iterator[tuple[int, Words]]:
    """Tokenize a batch in small slices, yielding each slice's row offset and words."""
    row_offset = 0
    for chunk in tasks.slice_batches(
        iter([batch.select(["text"])]), "text", HASH_BATCH_SIZE
    ):
        yield row_offset, Words([text or "" for text in chunk["text"].to_pylist()])
        row_offset += len(chunk)


def _count_ngrams(batches: tasks.Batches) -> Iterator[list]:
    """Yield a partition's counts by language, with one slot per hashed n-gram, then per script."""
    counts = defaultdict(lambda: np.zeros(N_FEATURES + N_SCRIPTS, np.int64))
    for batch in batches:
        for lang in pc.unique(batch["lang"]).to_pylist():
            for _, words in _iter_word_batches(
                batch.filter(pc.equal(batch["lang"], lang))
            ):
                letter_indices = np.flatnonzero(words.is_letter)
                for hashes in words.features:
                    np.add.at(counts[lang], hashes[letter_indices], 1)
                np.add.at(counts[lang][N_FEATURES:], words.script, words.length)
    for lang, slot_counts in counts.items():
        slots = np.flatnonzero(slot_counts)
        yield [pa.repeat(lang, len(slots)), slots, slot_counts[slots]]


def _predict_batches(
    model: LanguageModel, penalty: float, batches: tasks.Batches
) -> Iterator[list]:
    lang_names = pa.array([*model.languages, UNDETERMINED])
    text_batches = (
        batch.append_column("text", batch["doc"].field("text")) for batch in batches
    )
    for batch in tasks.slice_batches(
        text_batches, "text", DECODE_BATCH_SIZE // max(4, len(model.languages))
    ):
        scored_chunks = (
            (
                row_offset + words.text,
                words.start,
                words.length,
                words.script,
                model.score_words(words),
            )
            for row_offset, words in _iter_word_batches(batch)
        )
        text_idx, start, length, script, scores = map(
            np.hstack, zip(*scored_chunks, strict=True)
        )
        labels = viterbi_decode(
            scores, np.bincount(text_idx, minlength=len(batch)), penalty
        )
        labels[~model.writes.any(axis=0)[script]] = len(model.languages)

        first_words = np.flatnonzero(
            np.diff(text_idx * len(lang_names) + labels, prepend=-1)
        )
        last_words = np.flatnonzero(
            np.diff(text_idx * len(lang_names) + labels, append=-1)
        )
        span_text_idx = text_idx[first_words]
        span_label = labels[first_words]
        fields = [
            start[first_words],
            start[last_words] + length[last_words],
            lang_names.take(span_label),
        ]
        spans = pa.ListArray.from_arrays(
            np.searchsorted(span_text_idx, np.arange(len(batch) + 1)).astype(np.int32),
            pa.StructArray.from_arrays(fields, fields=list(SPAN_TYPE)),
        )
        n_letters = np.add.reduceat(length, first_words)
        span_scores = np.add.reduceat(scores, first_words, axis=1)
        pred_label, score = _aggregate_span_predictions(
            len(batch), span_text_idx, span_label, n_letters, span_scores.T
        )
        yield [batch["doc"], lang_names.take(pred_label), score, spans]


def _aggregate_span_predictions(
    n_texts: int,
    text: np.ndarray,
    label: np.ndarray,
    letter_counts: np.ndarray,
    span_scores: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate span labels, letter counts and scores into one language and score per text."""
    n_languages = span_scores.shape[1]
    rows = np.arange(n_texts)
    letters_by_lang = np.zeros((n_texts, n_languages + 1))
    np.add.at(letters_by_lang, (text, label), letter_counts)
    pred_label = letters_by_lang[:, :-1].argmax(axis=1)
    n_letters = letters_by_lang.sum(axis=1)
    logits = np.zeros((n_texts, n_languages))
    np.add.at(logits, text, span_scores * (label == pred_label[text])[:, None])
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))
    score = (
        letters_by_lang[rows, pred_label]
        / np.maximum(n_letters, 1)
        * odds[rows, pred_label]
        / odds.sum(axis=1)
    )
    return np.where(n_letters > 0, pred_label, n_languages), score
