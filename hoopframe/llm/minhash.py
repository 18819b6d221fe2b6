"""Near-duplicate detection using a multi-index Hamming join on b-bit MinHash signatures.

1. Compute a signature for every text, and keep one representative per distinct shingle set.
2. Bucket the signatures. Signatures of similar texts differ in few positions, so by the pigeonhole
   principle, given enough chunks, some chunk differs in at most ``chunk_errors`` positions. Each
   chunk is hashed once per combination of ignored positions, which guarantees that any two
   signatures within the distance threshold share a bucket (Norouzi, Punjani and Fleet, 2012).
3. Cluster the close signatures within each bucket. The number of allowed mismatches is increased
   incrementally, and buckets that fall within a single known cluster are skipped.
4. Fetch each cluster's texts once, and verify candidate pairs on their full shingle sets.

A hot bucket or cluster whose texts only share a template is split by their rare shingles. This
never separates two similar texts, and avoids comparing all the remaining pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from hoopframe.llm import tasks
from hoopframe.llm.chances import binomial_lower_bound
from hoopframe.llm.components import connected_components, with_roots
from hoopframe.llm.linking import FamilyPartitioner, LinkPredicate, link_groups
from hoopframe.llm.prefix_filter import set_families
from hoopframe.llm.sieve import prefiltered_lookup_join
from hoopframe.operators.joins import lookup_join
from hoopframe.session import get_shuffle_partitions
from hoopframe.sources.scratch import materialize, stores_result

SHINGLE_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
SHINGLE_BATCH_SIZE = 1024
# When sizing blocks, a text counts as one member, plus one for each multiple of this many bytes.
BYTES_PER_MEMBER = 8192

SIGNATURES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "fingerprint": pa.binary(),
        "signature": pa.binary(),
    }
)
PROBES_SCHEMA = pa.schema(
    {"id": pa.int64(), "cluster": pa.int64(), "groups": pa.list_(pa.int64())}
)
SHINGLE_SETS_SCHEMA = pa.schema({"id": pa.int64(), "shingles": pa.list_(pa.int64())})


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and search parameters for near-duplicate detection.

    Attributes:
        percent: The minimum Jaccard similarity for linking two shingle sets, in percent.
        shingle_words: The number of words in a shingle.
        n_hashes: The number of hash values in a signature.
        bits: The number of bits kept from each minimum hash value, up to 16.
        chunk_errors: The maximum mismatches in a chunk for two signatures to share a bucket.
        miss: The probability that a pair at exactly ``percent`` exceeds ``max_distance``.
        block_size: The approximate number of bucket or cluster members a task holds at a time.
    """

    percent: int = 80
    shingle_words: int = 5
    n_hashes: int = 128
    bits: int = 16
    chunk_errors: int = 1
    miss: float = 1e-5
    block_size: int = 512

    def __post_init__(self) -> None:
        if not (0 < self.percent <= 100 and 1 <= self.bits <= 16):
            raise ValueError(
                "percent must lie between 1 and 100, and bits between 1 and 16"
            )
        if len(self.chunks[-1]) <= self.chunk_errors:
            raise ValueError(
                "The signature is too short for this similarity; raise n_hashes"
            )

    @cached_property
    def max_distance(self) -> int:
        """The maximum Hamming distance between the signatures of a candidate pair."""
        return self.n_hashes - binomial_lower_bound(
            self.n_hashes, self.percent / 100, self.miss
        )

    @cached_property
    def chunks(self) -> list[np.ndarray]:
        """Signature positions, in enough chunks that pairs within ``max_distance`` share a bucket."""
        n_chunks = self.max_distance // (self.chunk_errors + 1) + 1
        return np.array_split(np.arange(self.n_hashes), n_chunks)

    def shingles(self, text: bytes | None) -> np.ndarray:
        """Return a text's distinct shingles as sorted 64-bit hashes."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, (text or b"").lower().split()), np.uint64
        )
        width = max(1, min(self.shingle_words, len(word_hashes)))
        hashes = word_hashes[: len(word_hashes) - width + 1]
        for shift in range(1, width):
            hashes = (
                hashes * SHINGLE_MULTIPLIER + word_hashes[shift : shift + len(hashes)]
            )
        hashes.sort()
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the low bits of the minimum shingle hash under each of ``n_hashes`` permutations."""
        values = (shingles >> 32).astype(np.uint32) | 1
        min_hashes = np.full(self.n_hashes, 2**32 - 1, np.uint32)
        for start in range(0, len(values), SHINGLE_BATCH_SIZE):
            permuted = self._multipliers * values[start : start + SHINGLE_BATCH_SIZE]
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        return ((min_hashes >> 1) & (2**self.bits - 1)).astype(np.uint16)

    def bucket_keys(self, signatures: np.ndarray, errors: int) -> np.ndarray:
        """Return one key per signature, chunk and combination of ``errors`` ignored positions."""
        rng = np.random.default_rng(errors)
        values = signatures.astype(np.uint64) + 1
        keys = [
            values[:, positions]
            @ rng.integers(2**64, size=len(positions), dtype=np.uint64)
            for chunk in self.chunks
            for positions in combinations(chunk, len(chunk) - errors)
        ]
        return np.stack(keys, axis=1).view(np.int64)

    def are_close(
        self, signatures: np.ndarray, row: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the candidates within Hamming distance ``max_distance`` of ``row``."""
        return (signatures[candidates] != signatures[row]).sum(
            axis=1
        ) <= self.max_distance

    @cached_property
    def _multipliers(self) -> np.ndarray:
        rng = np.random.default_rng(0)
        return rng.integers(2**32, size=(self.n_hashes, 1), dtype=np.uint32) | 1


@stores_result
def near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer words
    than a shingle forms one shingle. A component is identified by its smallest id, which is kept.

    A null or blank ``text`` matches nothing, and long texts are not truncated. Rows with the same
    ``doc_id`` share a component. A row with a null id matches nothing and is kept, with a null
    component. Other columns are ignored, and empty input returns an empty result.
    """
    texts = docs.selectExpr("bigint(doc_id) AS id", "binary(text) AS text")
    signatures = materialize(
        tasks.map_to_rows(
            texts, partial(_compute_signatures, minhash), SIGNATURES_SCHEMA
        )
    )
    is_linkable = F.expr("n_shingles > 0 AND doc_id IS NOT NULL")
    distinct_sets = materialize(
        signatures.filter(is_linkable)
        .groupBy("fingerprint", "signature")
        .agg(F.min("doc_id").alias("id"))
    )
    family_partitioner = partial(_assign_families, texts, minhash)
    clusters = hamming_clusters(
        distinct_sets.select("id", "signature"), minhash, family_partitioner
    )
    components = _verify_clusters(texts, clusters, minhash, family_partitioner)
    with_representative = lookup_join(
        signatures.filter(is_linkable), distinct_sets.drop("signature"), ["fingerprint"]
    )
    return (
        lookup_join(with_representative, components, ["id"])
        .unionByName(signatures.filter(~is_linkable), allowMissingColumns=True)
        .selectExpr(
            "doc_id", "n_shingles", "coalesce(root, id, doc_id) AS component_id"
        )
        .withColumn("kept", F.expr("doc_id <=> component_id"))
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows that ``near_duplicates`` keeps, with all their columns.

    Rows are filtered by id, so all duplicates of a kept row remain. Extra columns may have any name.
    """
    dropped_ids = near_duplicates(docs, minhash).filter("NOT kept").select("doc_id")
    keyed_docs = docs.selectExpr("bigint(doc_id) AS doc_id", "struct(*) AS doc")
    return prefiltered_lookup_join(
        keyed_docs, dropped_ids, ["doc_id"], "left_anti"
    ).select("doc.*")


def hamming_clusters(
    signatures: DataFrame,
    minhash: MinHash,
    family_partitioner: FamilyPartitioner | None = None,
) -> DataFrame:
    """Return the ``(id, root)`` connected components of signature pairs within ``max_distance``.

    Args:
        family_partitioner: Splits hot buckets. If set, close pairs across families may be missed.
    """
    # Each signature explodes into many keys, so its small byte size is a poor basis for task sizing.
    n_partitions = get_shuffle_partitions(signatures.sparkSession)
    linker = partial(_make_hamming_predicate, minhash)
    clusters = signatures.selectExpr("id", "id AS root").limit(0)
    for errors in range(minhash.chunk_errors + 1):
        clustered = lookup_join(signatures, clusters, ["id"]).repartition(
            n_partitions, "id"
        )
        keyed = tasks.map_to_columns(
            clustered, partial(_compute_bucket_keys, minhash, errors), PROBES_SCHEMA
        )
        probes = keyed.selectExpr("id", "cluster", "explode(groups) AS group")
        multi_cluster_buckets = materialize(
            probes.groupBy("group")
            .agg(F.expr("min(cluster) < max(cluster) AS is_mixed"))
            .filter("is_mixed")
            .select("group")
        )
        candidates = prefiltered_lookup_join(
            probes, multi_cluster_buckets, ["group"], "left_semi"
        )
        members = materialize(
            candidates.join(signatures, "id").withColumn("weight", F.lit(1))
        )
        links = link_groups(members, linker, minhash.block_size, family_partitioner)
        clusters = connected_components(links.union(clusters))
    return clusters


def _verify_clusters(
    texts: DataFrame,
    clusters: DataFrame,
    minhash: MinHash,
    family_partitioner: FamilyPartitioner,
) -> DataFrame:
    """Recompute components within each cluster from the pairs that pass the exact Jaccard check."""
    clustered = with_roots(clusters).toDF("id", "group")
    members = prefiltered_lookup_join(
        texts.filter("text IS NOT NULL"), clustered, ["id"], "inner"
    )
    weight_expr = f"length(text) div {BYTES_PER_MEMBER} + 1 AS weight"
    weighted = materialize(members.selectExpr("*", weight_expr, "id AS cluster"))
    links = link_groups(
        weighted,
        partial(_make_jaccard_predicate, minhash),
        minhash.block_size,
        family_partitioner,
    )
    return connected_components(links)


def _assign_families(texts: DataFrame, minhash: MinHash, ids: DataFrame) -> DataFrame:
    selected_texts = prefiltered_lookup_join(texts, ids, ["id"], "left_semi").distinct()
    shingle_sets = tasks.map_to_columns(
        selected_texts, partial(_compute_shingles, minhash), SHINGLE_SETS_SCHEMA
    )
    return set_families(shingle_sets, minhash.percent)


def _compute_shingles(minhash: MinHash, batches: tasks.Batches) -> Iterator[list]:
    for batch in batches:
        shingle_sets = [
            minhash.shingles(text.as_py()).view(np.int64) for text in batch["text"]
        ]
        yield [batch["id"], shingle_sets]


def _compute_signatures(minhash: MinHash, batches: tasks.Batches) -> Iterator[tuple]:
    for doc_id, text in tasks.records(batches):
        shingles = minhash.shingles(text)
        yield doc_id, len(shingles), xxh3_128_digest(shingles), minhash.signature(
            shingles
        ).tobytes()


def _compute_bucket_keys(
    minhash: MinHash, errors: int, batches: tasks.Batches
) -> Iterator[list]:
    for batch in batches:
        keys = minhash.bucket_keys(_decode_signatures(batch), errors)
        yield [batch["id"], batch["root"].fill_null(batch["id"]), tasks.as_lists(keys)]


def _decode_signatures(batch: pa.RecordBatch) -> np.ndarray:
    buffer = b"".join(batch["signature"].to_pylist())
    return np.frombuffer(buffer, np.uint16).reshape(len(batch), -1)


def _make_hamming_predicate(minhash: MinHash, batch: pa.RecordBatch) -> LinkPredicate:
    return partial(minhash.are_close, _decode_signatures(batch))


def _make_jaccard_predicate(minhash: MinHash, batch: pa.RecordBatch) -> LinkPredicate:
    shingle_sets = [minhash.shingles(text) for text in batch["text"].to_pylist()]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    signatures = np.stack([minhash.signature(shingles) for shingles in shingle_sets])

    def is_linked(row: int, candidates: np.ndarray) -> np.ndarray:
        is_match = minhash.are_close(signatures, row, candidates) & (
            sizes[candidates] * sizes[row] > 0
        )
        if len(close_rows := candidates[is_match]):
            row_shingles = shingle_sets[row]
            other_shingles = np.concatenate([shingle_sets[i] for i in close_rows])
            is_shared = (
                row_shingles.take(
                    np.searchsorted(row_shingles, other_shingles), mode="clip"
                )
                == other_shingles
            )
            intersection_sizes = np.add.reduceat(
                is_shared, np.cumsum(sizes[close_rows]) - sizes[close_rows], dtype=int
            )
            union_sizes = sizes[row] + sizes[close_rows] - intersection_sizes
            is_match[np.flatnonzero(is_match)] = (
                100 * intersection_sizes >= minhash.percent * union_sizes
            )
        return is_match

    return is_linked
