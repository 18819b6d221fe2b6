"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the table directory. Every
stage except the last preserves the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession

from hoopframe.llm.exact_dedup import drop_exact_duplicates
from hoopframe.llm.language import LanguageModel, filter_by_language_score
from hoopframe.llm.minhash import MinHash, drop_near_duplicates
from hoopframe.llm.mixing import mix_sources, cyclic_weights
from hoopframe.llm.packing import pack_documents
from hoopframe.llm.queries import SOURCE_WEIGHTS, TOKENIZER_FILE, read_documents
from hoopframe.llm.tokens import Vocabulary
from hoopframe.sources.scratch import stores_result


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language ID model on the labelled documents and drop texts that match no language.

    Null texts and texts without letters are dropped. A null ``lang`` does not exclude a document,
    and if no document is labelled, all texts containing letters are kept.
    """
    return filter_by_language_score(docs, LanguageModel.fit(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping one row with the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster texts at 80% similarity on 5-word shingles and keep the smallest id per cluster.

    Rows with no words or a null id are never matched and are always kept.
    """
    return drop_near_duplicates(docs, MinHash(percent=80, shingle_words=5))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that word counts per source follow the cyclic weights 1, 2 and 3.

    A document appears up to three times with its original id. Documents without words are dropped.
    A null source is treated as a separate source.
    """
    return mix_sources(docs, cyclic_weights(SOURCE_WEIGHTS))


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences, returning one row per chunk with its token ids.

    Every copy of a document is packed. A null text produces only the end-of-sequence token.
    """
    return pack_documents(docs, Vocabulary.load(TOKENIZER_FILE), end_id=0)


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("source_mix", source_mix),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet.

    Empty input produces an empty result.
    """
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stores_result(stage)(spark, docs, sf_dir)
    return docs
