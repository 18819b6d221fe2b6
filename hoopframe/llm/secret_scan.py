"""Detect credentials in text, using a random forest to filter out false positives.

A high-recall regex extracts candidates: long unbroken strings and assigned values. The forest is
trained on manually labelled findings and scores each candidate on its length, character class
transitions, dictionary coverage, path and surrounding words. Everything runs in the JVM, using
Spark SQL and MLlib.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopframe.sources.scratch import materialize, scratch_scope

ASSIGNMENT_PATTERN = r"""[=:](?!//)[ \t]{0,8}["']?"""
CANDIDATE_PATTERN = rf"""{ASSIGNMENT_PATTERN}[^\s"',;=]{{8,}}|[A-Za-z0-9_+/-]{{16,}}"""
CHARACTER_CLASSES = {
    "lower": "[a-z]",
    "upper": "[A-Z]",
    "digit": "[0-9]",
    "symbol": "[^a-zA-Z0-9]",
}

CONTEXT_CHARS = 48
SHORTEST_WORD, LONGEST_WORD = 3, 10
CONTEXT_WORDS = 128
TRAINING_PARTITIONS = 4

FINDING_COLUMNS = ("path", "before", "candidate", "after")


def find_candidates(docs: DataFrame, path_column: str = "source") -> DataFrame:
    """Extract candidate secrets with their surrounding context.

    Returns ``doc_id``, ``start``, ``path``, ``before``, ``candidate`` and ``after``. ``start`` is a
    zero-based offset in code points. The context never extends into an adjacent candidate.
    """
    text = F.replace(F.col("text"), F.lit("\0"), F.lit(" "))
    # A single regex pass puts unmatched text at even indices and matches at odd indices.
    parts = F.split(F.regexp_replace(text, CANDIDATE_PATTERN, "\0$0\0"), "\0")
    is_match = F.col("place") % 2 == 1
    document_key = ["doc_id", "path", "checksum"]
    document_window = Window.partitionBy(*document_key).orderBy("place")
    prefix = F.regexp_extract("match", f"^{ASSIGNMENT_PATTERN}", 0)
    return (
        docs.select("doc_id", F.col(path_column).alias("path"), "text")
        .withColumns(
            {"checksum": F.xxhash64("text"), "n_bytes": F.octet_length("text")}
        )
        .select(*document_key, "n_bytes", F.posexplode(parts).alias("place", "part"))
        .filter(is_match | (F.octet_length("part") < F.col("n_bytes")))
        .select(
            *document_key,
            "place",
            F.length("part").alias("n_chars"),
            F.when(is_match, F.col("part")).alias("match"),
            F.left("part", F.lit(CONTEXT_CHARS)).alias("head"),
            F.right("part", F.lit(CONTEXT_CHARS)).alias("tail"),
        )
        .distinct()
        .withColumns(
            {
                "start": F.sum("n_chars").over(document_window)
                - F.col("n_chars")
                + F.length(prefix),
                "before": F.concat(F.lag("tail").over(document_window), prefix),
                "candidate": F.substr("match", F.length(prefix) + 1),
                "after": F.lead("head").over(document_window),
            }
        )
        .filter(is_match)
        .select("doc_id", "start", *FINDING_COLUMNS)
    )


@scratch_scope()
def common_words(docs: DataFrame, n_words: int = 20_000) -> list[str]:
    """Build a dictionary of the a-z words with the highest document frequency (at least two)."""
    pattern = f"(?<![a-z0-9])[a-z]{{{SHORTEST_WORD},{LONGEST_WORD}}}+(?![a-z0-9])"
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(pattern), 0))
    counts_df = docs.select(F.explode(words).alias("word")).groupBy("word").count()
    top_words_df = (
        counts_df.filter("count > 1").orderBy(F.desc("count"), "word").limit(n_words)
    )
    # Materialize first: a direct collect would also fetch each task's top words to the driver.
    return sorted(row.word for row in materialize(top_words_df).collect())


@dataclass(frozen=True)
class SecretScanner:
    """A trained random forest and the dictionary used to compute its features."""

    dictionary: tuple[str, ...]
    forest: PipelineModel

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        dictionary: Sequence[str],
        max_findings: int = 100_000,
        n_trees: int = 40,
        seed: int = 0,
    ) -> "SecretScanner":
        """Train on ``find_candidates`` output labelled with a boolean ``is_secret`` column.

        Rows without a label or a candidate are skipped. Other nulls are treated as empty strings.

        Args:
            dictionary: Words in the corpus's languages, for example from ``common_words``.
            max_findings: Maximum number of labelled rows to train on, sampled by a seeded hash.

        Raises:
            ValueError: If the training data has no secrets or no false positives.
        """
        labelled_df = findings.select(
            *FINDING_COLUMNS, F.col("is_secret").cast("int").alias("label")
        )
        sample_hash = F.xxhash64(F.lit(seed), *labelled_df.columns)
        valid_df = labelled_df.filter("label IS NOT NULL AND candidate <> ''")
        sampled_df = (
            valid_df.orderBy(sample_hash)
            .limit(max_findings)
            .repartition(TRAINING_PARTITIONS)
        )
        features = _numeric_features(dictionary)
        stages = [
            CountVectorizer(
                inputCol="context", outputCol="words", vocabSize=CONTEXT_WORDS
            ),
            VectorAssembler(inputCols=[*features, "words"], outputCol="features"),
            # With 0/1 labels, variance gives the same splits as Gini impurity and the prediction is
            # the probability. MLlib's classifier would serialize the session into tasks through
            # its training summary, which fails once that session has used an Observation.
            RandomForestRegressor(
                numTrees=n_trees,
                maxDepth=10,
                featureSubsetStrategy="onethird",
                seed=seed,
            ),
        ]
        with scratch_scope():
            training_df = materialize(
                sampled_df.withColumns({**features, "context": _context_tokens()})
            )
            if training_df.select("label").distinct().count() < 2:
                raise ValueError(
                    "The findings must hold both secrets and false positives"
                )
            return cls(tuple(dictionary), Pipeline(stages=stages).fit(training_df))

    def judge(self, candidates: DataFrame) -> DataFrame:
        """Score ``find_candidates`` output, adding the ``probability`` that each is a secret."""
        input_df = candidates.drop("probability").select(
            *FINDING_COLUMNS, F.struct("*").alias("row")
        )
        features_df = input_df.withColumns(
            {**_numeric_features(self.dictionary), "context": _context_tokens()}
        )
        return self.forest.transform(features_df).selectExpr(
            "row.*", "prediction AS probability"
        )

    def scan(
        self, docs: DataFrame, path_column: str = "source", min_probability: float = 0.5
    ) -> DataFrame:
        """Return one row per secret with its location and fingerprint, without exposing its value.

        The columns are ``doc_id``, ``path``, ``start`` and ``length`` (in code points), a
        three-character ``preview``, ``secret_sha256`` and ``probability``.

        Each ``text`` is scanned in full; null or empty text yields no findings. A null path adds no
        tokens, and null ids are preserved. Duplicate rows are reported once. ``min_probability`` is
        inclusive. Other columns are ignored, and empty input returns no rows.
        """
        # Materialized so that the filter below does not make Spark compute the features twice.
        scored_df = self.judge(find_candidates(docs, path_column)).selectExpr(
            "doc_id",
            "path",
            "start",
            "bigint(length(candidate)) AS length",
            "left(candidate, 3) AS preview",
            "sha2(candidate, 256) AS secret_sha256",
            "probability",
        )
        return materialize(scored_df).filter(F.col("probability") >= min_probability)


def dictionary_coverage(column: str, dictionary: Sequence[str]) -> Column:
    """Return the fraction of a column's characters covered by dictionary words, ignoring case."""
    words = {word.lower() for word in dictionary if word.isascii() and word.isalpha()}
    words_sql = ", ".join(f"'{word}'" for word in ["", *sorted(words)])
    stems_sql = (
        f"regexp_extract_all(lower({column}), '(?=([a-z]{{1,{LONGEST_WORD}}}))', 1)"
    )
    longest_match_sql = f"array_max(filter(sequence(1, length(stem)), n -> left(stem, n) IN ({words_sql})))"
    # At each letter, ``reach`` is the number of remaining letters covered by words matched so far.
    coverage = F.aggregate(
        F.expr(f"transform({stems_sql}, stem -> coalesce({longest_match_sql}, 0))"),
        F.expr("struct(0 AS reach, 0 AS total)"),
        lambda acc, word_length: F.struct(
            (remaining := F.greatest(acc.reach - 1, word_length)).alias("reach"),
            (acc.total + (remaining > 0).cast("int")).alias("total"),
        ),
    )
    return F.try_divide(coverage.total, F.length(column))


def _numeric_features(dictionary: Sequence[str]) -> dict[str, Column]:
    length = F.length("candidate")

    def match_rate(pattern: str) -> Column:
        return F.try_divide(F.regexp_count("candidate", F.lit(pattern)), length)

    features = {
        "length": length,
        "transitions": match_rate(
            "|".join(f"{regex}+" for regex in CHARACTER_CLASSES.values())
        ),
        "repeats": match_rate(r"(.)(?=\1)"),
        **{
            f"{name}_share": match_rate(regex)
            for name, regex in CHARACTER_CLASSES.items()
        },
        "coverage": dictionary_coverage("candidate", dictionary),
        "is_assigned": F.col("before").rlike(f"{ASSIGNMENT_PATTERN}$").cast("int"),
    }
    return {name: F.coalesce(value, F.lit(0.0)) for name, value in features.items()}


def _context_tokens() -> Column:
    """Return the path tokens, the two tokens before the candidate and the first token after it."""

    def tokenize(column: str) -> Column:
        spaced = F.regexp_replace(
            F.coalesce(column, F.lit("")), "(?<=[a-z])(?=[A-Z])", " "
        )
        words = F.regexp_extract_all(F.lower(spaced), F.lit(r"\p{L}+"), 0)
        return F.transform(words, lambda word: F.concat(F.lit(f"{column}:"), word))

    before = F.slice(F.reverse(tokenize("before")), 1, 2)
    after = F.slice(tokenize("after"), 1, 1)
    # The constant token ensures the vocabulary is never empty.
    return F.concat(F.array(F.lit("any")), tokenize("path"), before, after)
