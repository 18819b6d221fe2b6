"""Detect near-duplicate embeddings by counting collisions on sorted random projections.

Similar unit vectors are close on most one-dimensional random projections. Each vector defines a
window around its value on every projection, and another vector collides with it once per window it
falls into. Cosine similarity is computed only for pairs with enough collisions. The required count
is calibrated to bound the false-negative probability of a pair at the similarity threshold
(query-aware LSH; Huang et al., 2015).

Collisions are counted in tiles (block pairs) of bounded size. Each label's vectors are first hashed
into buckets (``cell``) by random hyperplanes, using enough independent hash tables (``cut``) to
meet the false-negative bound; larger labels benefit from more hyperplanes. Buckets that are still
large are split into blocks.

Hyperplanes cannot split a dense cluster of near duplicates. However, by the triangle inequality,
vectors within half the threshold angle of a centroid form a clique. Matches within a clique are
counted by aggregation instead of searched for, and its members are compared only with vectors
outside it, so the cost of a dense cluster is linear in its size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopframe.llm import tasks
from hoopframe.llm.chances import binomial_lower_bound
from hoopframe.llm.components import connected_components
from hoopframe.operators.joins import lookup_join
from hoopframe.sources.scratch import materialize, stores_result

# Window half-width, as a multiple of the distance between two unit vectors at the threshold.
WINDOW_WIDTH_FACTOR = 1.5
QUERY_BATCH_SIZE = 128
# Approximate sample size per large family for seeding centroids. Affects cost but not recall.
N_PIVOTS = 64
NO_CLIQUE = -1
ROUNDING_TOLERANCE = 1e-9

IS_COMPARABLE = """coalesce(vec_id IS NOT NULL AND label IS NOT NULL
    AND forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x <> 0), false)"""

PART = ("family", "part")
CLIQUE = ("family", "clique")
MEMBER_COLUMNS = ("family", "id", "copies", "embedding")
CELL_KEY = ("family", "n_planes", "cut", "cell")
TILE_KEY = (*CELL_KEY, "low", "high")
MATCHES_SCHEMA = pa.schema(
    {"id": pa.int64(), "root": pa.int64(), "n_links": pa.int64()}
)


@dataclass(frozen=True)
class ProjectionSearch:
    """Similarity threshold and LSH parameters for the near-duplicate search.

    Attributes:
        threshold: Minimum cosine similarity for two vectors to match.
        n_lines: Number of random projections used to count collisions.
        miss: Maximum false-negative probability for a pair exactly at the threshold.
        block_size: Approximate number of vectors on each side of a tile.
    """

    threshold: float = 0.93
    n_lines: int = 64
    miss: float = 1e-6
    block_size: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold < 1:
            raise ValueError("threshold must lie strictly between 0 and 1")

    @cached_property
    def min_collisions(self) -> int:
        """Minimum number of collisions for a pair to become a candidate for verification."""
        return binomial_lower_bound(
            self.n_lines, math.erf(WINDOW_WIDTH_FACTOR / 2**0.5), self.miss / 2
        )

    def n_cuts(self, n_planes: int) -> int:
        """Return the number of hash tables needed for a similar pair to share a bucket in one."""
        collision_prob = (1 - math.acos(self.threshold) / math.pi) ** n_planes
        return (
            math.ceil(math.log(self.miss / 2) / math.log1p(-collision_prob))
            if n_planes
            else 1
        )

    def n_planes(self, n_vectors: int) -> int:
        """Return the number of hyperplanes per hash table that minimizes tiles per vector."""
        n_blocks = n_vectors / self.block_size
        return min(range(32), key=lambda n: self.n_cuts(n) * math.ceil(n_blocks / 2**n))

    def cells(
        self, unit_vectors: np.ndarray, n_planes: int, n_tables: int
    ) -> np.ndarray:
        """Return each vector's bucket in each of the first ``n_tables`` hash tables."""
        rng = np.random.default_rng([self.seed, 1])
        sign_bits = (
            unit_vectors
            @ rng.standard_normal((n_tables * n_planes, unit_vectors.shape[1])).T
            > 0
        )
        return sign_bits.reshape(len(unit_vectors), n_tables, n_planes) @ (
            1 << np.arange(n_planes)
        )

    def cliques(self, unit_vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        """Assign each vector the first centroid within half the threshold angle, or ``NO_CLIQUE``.

        Each centroid is the mean direction of a pivot and the pivots that match it.
        """
        if not len(pivots):
            return np.full(len(unit_vectors), NO_CLIQUE)
        adjacency = (pivots @ pivots.T >= self.threshold) | np.eye(
            len(pivots), dtype=bool
        )
        min_cosine = math.cos(math.acos(self.threshold) / 2) + ROUNDING_TOLERANCE
        is_near = unit_vectors @ _l2_normalize(adjacency @ pivots).T >= min_cosine
        return np.where(is_near.any(axis=1), is_near.argmax(axis=1), NO_CLIQUE)

    def candidates(
        self, queries: np.ndarray, targets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the query and target indices of pairs with enough collisions, per query batch."""
        directions = np.random.default_rng(self.seed).standard_normal(
            (self.n_lines, queries.shape[1])
        )
        radius = WINDOW_WIDTH_FACTOR * math.sqrt(2 - 2 * self.threshold)
        rank_dtype = np.min_scalar_type(2 * len(targets))
        windows = []
        for query_proj, target_proj in zip(
            directions @ queries.T, directions @ targets.T, strict=True
        ):
            order = np.argsort(target_proj)
            low, high = np.searchsorted(
                target_proj[order], [query_proj - radius, query_proj + radius]
            )
            ranks = np.argsort(order)
            windows.append(
                [array.astype(rank_dtype) for array in (ranks, low, high - low)]
            )
        for start in range(0, len(queries), QUERY_BATCH_SIZE):
            batch = slice(start, start + QUERY_BATCH_SIZE)
            counts = np.zeros(
                (len(queries[batch]), len(targets)), np.min_scalar_type(self.n_lines)
            )
            for ranks, low, width in windows:
                # Unsigned ranks below the window wrap around, so one comparison checks both bounds.
                counts += (ranks - low[batch, None] < width[batch, None]).view(np.uint8)
            rows, columns = np.nonzero(counts >= self.min_collisions)
            yield rows + start, columns


@stores_result
def embedding_duplicates(
    vectors: DataFrame, search: ProjectionSearch = ProjectionSearch()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vectors``.

    Two rows match if they have the same ``label`` and ``embedding`` dimension and their cosine
    similarity, in double precision, is at least the threshold. Each connected component is
    identified by its smallest id, which is marked as kept. Identical vectors, including duplicate
    rows, are searched once and count as matches of each other.

    A row is never matched, and is always kept, if its id or label is null, or if its vector is
    null, empty, all zeros or contains a null or non-finite element. Other columns are ignored, and
    empty input produces an empty result.
    """
    df = vectors.selectExpr("bigint(vec_id) AS vec_id", "label", "embedding")
    comparable = df.filter(IS_COMPARABLE)
    distinct = materialize(
        comparable.groupBy("label", "embedding").agg(
            F.min("vec_id").alias("id"), F.count("*").alias("copies")
        )
    )
    members = place_vectors(distinct, search)
    tiles = tasks.repartition_and_sort(
        replicate_to_tiles(members, search.block_size), TILE_KEY
    )
    tile_matches = tasks.map_to_columns(
        tiles, partial(_search_tiles, search), MATCHES_SCHEMA
    )
    matches = materialize(tile_matches.unionByName(_clique_links(members)))
    match_counts = matches.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    canonical_ids = lookup_join(comparable, distinct, ["label", "embedding"]).drop(
        "label", "embedding"
    )
    return (
        lookup_join(
            lookup_join(canonical_ids, match_counts, ["id"]),
            connected_components(matches),
            ["id"],
        )
        .unionByName(
            df.filter(f"NOT {IS_COMPARABLE}").select("vec_id"), allowMissingColumns=True
        )
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) + coalesce(copies, 1) - 1 AS n_links",
            "coalesce(root, id, vec_id) AS component_id",
        )
        .withColumn("kept", F.expr("vec_id <=> component_id"))
    )


@stores_result
def place_vectors(distinct: DataFrame, search: ProjectionSearch) -> DataFrame:
    """Assign each vector a ``clique`` and LSH buckets (``cells``) within its ``family``.

    A family is the set of vectors with the same label and dimension. Hyperplanes cannot split its
    largest clique, so that clique counts as one vector when choosing the number of hyperplanes.

    Args:
        distinct: One row per comparable ``label`` and ``embedding``, with ``id`` and ``copies``.
    """
    family_key = F.expr("concat(size(embedding), ' ', string(label))")
    members = _with_cliques(
        distinct.withColumn("family", family_key).select(*MEMBER_COLUMNS), search
    )
    planes_by_log_size = F.lit([search.n_planes(2**power) for power in range(48)])
    effective_size = F.expr(f"sum(count) - max(if(clique = {NO_CLIQUE}, 0, count - 1))")
    n_planes = F.get(planes_by_log_size, F.ceil(F.log2(effective_size)).cast("int"))
    plane_counts = (
        members.groupBy(*CLIQUE)
        .count()
        .groupBy("family")
        .agg(n_planes.alias("n_planes"))
    )
    sorted_members = lookup_join(
        members, plane_counts, ["family"]
    ).sortWithinPartitions("family")
    schema = pa.schema(
        [*tasks.arrow_schema(sorted_members), ("cells", pa.list_(pa.int64()))]
    )
    return tasks.map_to_columns(sorted_members, partial(_assign_cells, search), schema)


def replicate_to_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Replicate bucketed vectors so that each pair in a bucket shares exactly one tile.

    The exception is a bucket's largest clique, if it exceeds the block size (``crowd``). It gets
    dedicated blocks that are paired only with the blocks of the remaining vectors, so pairs within
    it are never compared.
    """
    bucketed = members.selectExpr("*", "posexplode(cells) AS (cut, cell)").drop("cells")
    is_large_clique = f"clique <> {NO_CLIQUE} AND count > {block_size}"
    clique_sizes = bucketed.groupBy(*CELL_KEY, "clique").count()
    bucket_stats = clique_sizes.groupBy(*CELL_KEY).agg(
        F.sum("count").alias("n_members"),
        F.expr(f"max(if({is_large_clique}, struct(count, clique), NULL)) AS largest"),
    )
    block_counts = bucket_stats.selectExpr(
        *CELL_KEY,
        "largest.clique AS crowd",
        f"ceil(coalesce(largest.count, 0) / {block_size}) AS n_crowded",
        f"ceil((n_members - coalesce(largest.count, 0)) / {block_size}) AS n_open",
    )
    block_id = "if(in_crowd, n_open + pmod(xxhash64(id), n_crowded), pmod(xxhash64(id), n_open))"
    n_paired_blocks = "n_open + if(in_crowd, 0, n_crowded)"
    return (
        lookup_join(bucketed, block_counts, CELL_KEY)
        .filter("n_open > 0")
        .withColumn("in_crowd", F.expr("clique <=> crowd"))
        .withColumn("block", F.expr(block_id))
        .withColumn("other", F.expr(f"explode(sequence(0, {n_paired_blocks} - 1))"))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .select(*TILE_KEY, "block", "clique", "id", "copies", "embedding")
    )


def _with_cliques(members: DataFrame, search: ProjectionSearch) -> DataFrame:
    """Add the ``clique`` column.

    Families larger than one block are hash-partitioned, with pivots replicated to every partition.
    """
    large_families = materialize(
        members.groupBy("family").count().filter(f"count > {search.block_size}")
    )
    partitioned = (
        lookup_join(members, large_families, ["family"], "inner")
        .withColumn("n_parts", F.expr(f"ceil(count / {search.block_size})"))
        .withColumn("home", F.expr("pmod(xxhash64(id), n_parts)"))
        .withColumn("is_pivot", F.expr(f"pmod(xxhash64(1, id), count) < {N_PIVOTS}"))
        .withColumn(
            "part",
            F.expr("explode(if(is_pivot, sequence(0, n_parts - 1), array(home)))"),
        )
    )
    schema = pa.schema([*tasks.arrow_schema(members), ("clique", pa.int64())])
    clustered = tasks.map_to_columns(
        tasks.repartition_and_sort(partitioned, PART),
        partial(_find_cliques, search),
        schema,
    )
    unclustered = lookup_join(
        members, large_families, ["family"], "left_anti"
    ).withColumn("clique", F.lit(NO_CLIQUE))
    return materialize(clustered).unionByName(unclustered)


def _clique_links(members: DataFrame) -> DataFrame:
    """Return each clique member's root (the clique's smallest id) and intra-clique match count."""
    clique_members = members.filter(F.col("clique") != NO_CLIQUE).select(
        *CLIQUE, "id", "copies"
    )
    clique_stats = clique_members.groupBy(*CLIQUE).agg(
        F.min("id").alias("root"), F.sum("copies").alias("n_rows")
    )
    return lookup_join(clique_members, clique_stats, CLIQUE).selectExpr(
        "id", "root", "n_rows - copies AS n_links"
    )


def _find_cliques(search: ProjectionSearch, batches: tasks.Batches) -> Iterator[list]:
    for group in tasks.groups(batches, PART):
        unit_vectors = _l2_normalize(_to_scaled_matrix(group))
        is_primary = group["home"].to_numpy() == group["part"].to_numpy()
        # Pivots are sorted by value so that centroid indices are consistent across partitions.
        pivots = np.unique(unit_vectors[group["is_pivot"].to_numpy(False)], axis=0)
        yield [
            *group.select(MEMBER_COLUMNS).filter(is_primary).columns,
            search.cliques(unit_vectors[is_primary], pivots),
        ]


def _assign_cells(search: ProjectionSearch, batches: tasks.Batches) -> Iterator[list]:
    for batch in batches:
        for group in tasks.groups(iter([batch]), ["family"]):
            n_planes = group["n_planes"][0].as_py()
            buckets = search.cells(
                _l2_normalize(_to_scaled_matrix(group)),
                n_planes,
                search.n_cuts(n_planes),
            )
            yield [*group.columns, tasks.as_lists(buckets)]


def _search_tiles(search: ProjectionSearch, batches: tasks.Batches) -> Iterator[list]:
    """Yield the id, tile-local root and tile-local match count of each matched vector."""
    for tile in tasks.groups(batches, TILE_KEY):
        ids = tile["id"].to_numpy()
        copies = tile["copies"].to_numpy()
        match_counts = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        for a, b in _find_similar_pairs(search, tile):
            np.add.at(match_counts, a, copies[b])
            np.add.at(match_counts, b, copies[a])
            roots = _union_roots(roots, a, b)
        has_match = match_counts > 0
        yield [ids[has_match], ids[roots[has_match]], match_counts[has_match]]


def _find_similar_pairs(
    search: ProjectionSearch, tile: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield verified row pairs that share neither a clique nor a bucket in an earlier hash table."""
    _, n_planes, table_index, _, low, high = (
        tile[name][0].as_py() for name in TILE_KEY
    )
    vectors = _to_scaled_matrix(tile)
    blocks = tile["block"].to_numpy()
    cliques = tile["clique"].to_numpy()
    unit_vectors = _l2_normalize(vectors)
    norms = np.linalg.norm(vectors, axis=1)
    earlier_buckets = search.cells(unit_vectors, n_planes, table_index)
    queries = np.flatnonzero(blocks == low)
    targets = np.flatnonzero(blocks == high)
    for query_rows, target_rows in search.candidates(
        unit_vectors[queries], unit_vectors[targets]
    ):
        a, b = queries[query_rows], targets[target_rows]
        is_new = (a < b) | (low != high)
        is_new &= (cliques[a] != cliques[b]) | (cliques[a] == NO_CLIQUE)
        for buckets in earlier_buckets.T:
            is_new &= buckets[a] != buckets[b]
        a, b = a[is_new], b[is_new]
        (left, i), (right, j) = np.unique_inverse(a), np.unique_inverse(b)
        cosines = (vectors[left] @ vectors[right].T)[i, j] / (norms[a] * norms[b])
        yield a[cosines >= search.threshold], b[cosines >= search.threshold]


def _union_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the pairs in ``a`` and ``b`` using union-find and return each row's root."""
    while not np.array_equal(left := roots[a], right := roots[b]):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _to_scaled_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Return the embeddings as doubles, each scaled by a power of two so squares cannot overflow."""
    vectors = (
        batch["embedding"]
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(batch), -1)
    )
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
