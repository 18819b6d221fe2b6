"""Test secret scanning using held-out accuracy. All credentials are fake test data."""

import random
import string

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pytest import approx

from hoopframe.llm.secret_scan import (
    SecretScanner,
    common_words,
    dictionary_coverage,
    find_candidates,
)
from hoopframe.sources.scratch import create_small_dataframe
from tests.llm.corpora import make_documents, generate_text

DICTIONARY = (
    "account default example factory here manager request service value your".split()
)


def make_candidate_case(seed):
    """Return a text containing one candidate, its path, and whether the candidate is a secret."""
    rng = random.Random(seed)
    length = rng.randint(20, 44)
    key_name = rng.choice(["token", "password", "apiKey"])
    alphanumeric = "".join(rng.choices(string.ascii_letters + string.digits, k=length))
    hexadecimal = "".join(rng.choices("0123456789abcdef", k=length))
    lowercase = "".join(rng.choices(string.ascii_lowercase, k=length))
    line, path, is_secret = rng.choice(
        [
            (f'{key_name} = "{alphanumeric}"', "app/config", True),
            (f"{key_name}: {hexadecimal}", "app/config", True),
            (f"{key_name}={lowercase}", "app/config", True),
            # Each differs from a secret in one feature: path, key name, dictionary words or character transitions.
            (f'{key_name} = "{alphanumeric}"', "app/fixtures", False),
            (f"commit: {hexadecimal}", "app/config", False),
            (
                f"{key_name}={''.join(rng.sample(DICTIONARY, 8))[:length]}",
                "app/config",
                False,
            ),
            (f'{key_name} = "{"".join(sorted(alphanumeric))}"', "app/config", False),
        ]
    )
    return f"{generate_text(5, seed)} {line} {generate_text(5, -seed)}", path, is_secret


def make_corpus(spark, doc_ids):
    cases = {doc_id: make_candidate_case(doc_id) for doc_id in doc_ids}
    docs_df = make_documents(
        spark, [(doc_id, text, None, path) for doc_id, (text, path, _) in cases.items()]
    )
    return docs_df, {doc_id for doc_id, (*_, is_secret) in cases.items() if is_secret}


@pytest.fixture(scope="module")
def scanner(spark):
    docs_df, secret_ids = make_corpus(spark, range(700))
    findings_df = find_candidates(docs_df).withColumn(
        "is_secret", F.col("doc_id").isin(secret_ids)
    )
    return SecretScanner.fit(findings_df, DICTIONARY, max_findings=600, n_trees=15)


def test_removes_false_positives_from_held_out_texts(spark, scanner):
    docs_df, secret_ids = make_corpus(spark, range(1000, 1300))
    assert find_candidates(docs_df).count() == 300
    detected_ids = {row.doc_id for row in scanner.scan(docs_df).collect()}
    assert len(detected_ids ^ secret_ids) <= 6


def test_locates_secrets_in_edge_case_rows(spark, scanner):
    secret = "q7Zp2LmX9vK4tRb8Wc1NyH5d"
    line = f'token = "{secret}"'
    long_text = f"é🏀\0 {generate_text(50_000, 1)}"
    texts = {
        1: None,
        2: "",
        3: generate_text(99, 2),
        4: f"{long_text} {line}\n{line}",
        None: line,
    }
    rows = [(doc_id, text, None, "app/config") for doc_id, text in texts.items()]
    findings = scanner.scan(make_documents(spark, rows + rows)).collect()
    assert sorted(row.doc_id or 0 for row in findings) == [0, 4, 4]
    assert {
        texts[row.doc_id][row.start : row.start + row.length] for row in findings
    } == {secret}
    assert all(secret not in str(row) for row in findings)
    assert (
        scanner.scan(make_documents(spark, [(1, line)]), min_probability=0).first().path
        is None
    )
    assert scanner.scan(make_documents(spark, [])).count() == 0


def test_scan_works_after_session_has_observed_metrics(spark, scanner):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    assert scanner.scan(make_corpus(spark, range(9))[0], min_probability=0).count() == 9


def test_dictionary_coverage_counts_each_matched_character_once(spark):
    values = ["YourValue", "x_value_9", "valuexample", "zzzz", "", None]
    values_df = create_small_dataframe(
        spark, [(value,) for value in values], "value string"
    )
    actual = [
        row[0]
        for row in values_df.select(dictionary_coverage("value", DICTIONARY)).collect()
    ]
    assert actual == [1, approx(5 / 9), 1, 0, None, None]


def test_common_words_are_selected_by_document_frequency(spark):
    texts = [
        "Common rare rare a1bcd",
        "common usual a1bcd",
        "usual, common of",
        "of",
        None,
    ]
    assert common_words(make_documents(spark, enumerate(texts))) == ["common", "usual"]


def test_fit_requires_positive_and_negative_examples(spark):
    findings_df = find_candidates(make_corpus(spark, range(5))[0]).withColumn(
        "is_secret", F.lit(True)
    )
    with pytest.raises(ValueError, match="both"):
        SecretScanner.fit(findings_df, [])
