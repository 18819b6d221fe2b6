"""Queries that run the operators on Parquet tables and return compact, verifiable results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopframe.llm.chat import as_reply_chains, digest_conversations, format_reply_trees
from hoopframe.llm.embedding_dedup import ProjectionSearch, embedding_duplicates
from hoopframe.llm.exact_dedup import mark_exact_duplicates
from hoopframe.llm.language import LanguageModel, identify_languages
from hoopframe.llm.minhash import MinHash, near_duplicates
from hoopframe.llm.mixing import plan_mix, cyclic_weights
from hoopframe.llm.packing import pack_documents
from hoopframe.llm.suffix_dedup import remove_duplicate_substrings
from hoopframe.llm.token_files import read_token_files, write_token_files
from hoopframe.llm.tokens import Vocabulary
from hoopframe.sources.league import get_table_path
from hoopframe.sources.scratch import resolve_output_dir

TOKENIZER_FILE = "word_bpe_49k.json"
SOURCE_WEIGHTS = (1.0, 2.0, 3.0)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and any additional columns."""
    return spark.read.parquet(get_table_path(data_dir, "documents"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and checksum."""
    vocabulary = Vocabulary.load(TOKENIZER_FILE, tokenizer_dir)
    return pack_documents(
        read_documents(spark, data_dir), vocabulary, end_id=0
    ).selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "sequence_id",
        "offset",
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format each conversation, parse it back, and hash its turns and its masked text."""
    return digest_conversations(format_reply_trees(as_reply_chains(turns))).drop(
        "leaf_id"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled per document, with source weights cycling through 1, 2, 3."""
    plan_df = plan_mix(read_documents(spark, data_dir), cyclic_weights(SOURCE_WEIGHTS))
    return plan_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
        "source",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    is_held_out = F.expr("crc32(string(doc_id)) % 4 <=> 2")
    docs = read_documents(spark, data_dir)
    model = LanguageModel.fit(docs.filter(~is_held_out))
    predictions_df = identify_languages(docs.select("doc_id", "text"), model)
    return predictions_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        F.size("spans").alias("n_spans"),
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link same-label vectors with cosine similarity >= 0.93; return link counts and components."""
    embeddings_df = spark.read.parquet(get_table_path(data_dir, "embeddings"))
    return embedding_duplicates(embeddings_df, ProjectionSearch(threshold=0.93))


def token_file_digests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, then read back each document's position and checksum."""
    target_dir = resolve_output_dir(spark, output_dir)
    vocabulary = Vocabulary.load(TOKENIZER_FILE, tokenizer_dir)
    write_token_files(read_documents(spark, data_dir), target_dir, vocabulary, end_id=1)
    tokens_df = read_token_files(spark, target_dir)
    return tokens_df.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text hash and the id retained from its exact-duplicate group."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return mark_exact_duplicates(docs).selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        "sha2(coalesce(text, ''), 256) AS text_sha256",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component (Jaccard >= 85% on 5-word shingles)."""
    return near_duplicates(read_documents(spark, data_dir), MinHash(percent=85))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 400-byte substrings and summarize each document's removed and kept bytes."""
    return remove_duplicate_substrings(
        read_documents(spark, data_dir), length=400
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
