"""Find the connected members of each group without enumerating all pairs.

Each group is split into blocks of bounded weight, and a task builds a spanning forest per block.
A single-block group needs no further work. In a larger group, a few anchor members are replicated
to every block to connect the forests. Members connected to the anchors' main cluster are
"settled" and need not be compared with each other. Only the unsettled members are compared with
the whole group, in tiles (pairs of blocks). The result is exact, and the cost of a very large
group of near duplicates is linear in its size.

A group is "sparse" if its unsettled members exceed one block, so that its tile count would grow
quadratically. Such a group is first partitioned into families: subsets with no links between them.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopframe.llm import tasks
from hoopframe.operators.joins import lookup_join
from hoopframe.sources.scratch import materialize, stores_result

# Takes a row index and candidate row indices in a batch; returns a mask of the linked candidates.
LinkPredicate = Callable[[int, np.ndarray], np.ndarray]
LinkPredicateFactory = Callable[[pa.RecordBatch], LinkPredicate]
# Takes a materialized table of ids; assigns a ``family`` to each ``id`` that may link to another.
FamilyPartitioner = Callable[[DataFrame], DataFrame]

# About 16 anchors per group, capped at the average number of members per block.
N_ANCHORS = "least(16, n_members / n_blocks)"

BLOCK = ("group", "block")
TILE = ("group", "open_block", "block")
LINKS_SCHEMA = pa.schema({"id": pa.int64(), "root": pa.int64()})
# Each row is a link, or an unsettled member with its group's ``main`` cluster and block share.
FOREST_SCHEMA = pa.schema(
    [
        *LINKS_SCHEMA,
        *[(name, pa.int64()) for name in ("group", "n_blocks", "main")],
        ("share", pa.float64()),
    ]
)


def link_groups(
    members: DataFrame,
    linker: LinkPredicateFactory,
    block_weight: int,
    families: FamilyPartitioner | None = None,
) -> DataFrame:
    """Return ``(id, root)`` links with the same connectivity as all linked pairs within groups.

    Args:
        members: A materialized table with ``group``, ``id``, ``weight``, the columns ``linker``
            reads, and ``cluster``: an id the member is already connected to, or its own id. Members
            of the same cluster are not compared, and the returned links connect clusters.
        linker: Builds the link predicate for the rows of a batch.
        block_weight: The approximate total member weight that a task holds at a time.
        families: Partitions the members of sparse groups. Pairs across families are not checked.
    """
    group_sizes = members.groupBy("group").agg(
        F.count("*").alias("n_members"),
        F.ceil(F.sum("weight") / block_weight).alias("n_blocks"),
    )
    assigned_blocks = F.expr("if(is_plain, array(home), sequence(0, n_blocks - 1))")
    blocks = (
        lookup_join(members, group_sizes, ["group"], "inner")
        .withColumn("n_blocks", F.expr("least(n_blocks, ceil(n_members / 2))"))
        .withColumn("home", F.expr("pmod(xxhash64(id), n_blocks)"))
        .withColumn(
            "is_plain", F.expr(f"pmod(xxhash64(1, id), n_members) >= {N_ANCHORS}")
        )
        .withColumn("block", F.explode(assigned_blocks))
    )
    ordered = tasks.repartition_and_sort(blocks, BLOCK, ["is_plain", "id"])
    forest = materialize(
        tasks.map_to_rows(ordered, partial(_link_within_blocks, linker), FOREST_SCHEMA)
    )
    links = forest.filter("group IS NULL").select("id", "root")
    unsettled = forest.filter("group IS NOT NULL")
    if unsettled.isEmpty():
        return links
    unsettled_groups = materialize(
        unsettled.groupBy("group", "n_blocks", "main").agg(
            F.ceil(F.sum("share")).alias("n_open_blocks")
        )
    )
    sparse_groups = unsettled_groups.filter("n_open_blocks > 1").select("group")
    if families and not sparse_groups.isEmpty():
        links = links.union(
            link_groups(
                _split_groups_by_family(members, sparse_groups, families),
                linker,
                block_weight,
            )
        )
        unsettled_groups = unsettled_groups.filter("n_open_blocks = 1")
    ordered = tasks.repartition_and_sort(
        _replicate_to_tiles(members, unsettled, unsettled_groups), TILE, ["is_target"]
    )
    return links.union(
        tasks.map_to_rows(ordered, partial(_link_across_blocks, linker), LINKS_SCHEMA)
    )


@stores_result
def _split_groups_by_family(
    members: DataFrame, groups: DataFrame, families: FamilyPartitioner
) -> DataFrame:
    """Regroup the members of ``groups`` by ``(group, family)``, dropping those with no family."""
    group_members = lookup_join(members, groups, ["group"], "left_semi")
    with_family = lookup_join(
        group_members,
        families(materialize(group_members.select("id").distinct())),
        ["id"],
    )
    regrouped = with_family.withColumn("group", F.xxhash64("group", "family"))
    return regrouped.filter("family IS NOT NULL").drop("family")


def _replicate_to_tiles(
    members: DataFrame, unsettled: DataFrame, unsettled_groups: DataFrame
) -> DataFrame:
    """Replicate members so each unsettled member shares one tile with every member of its group."""
    group_members = lookup_join(members, unsettled_groups, ["group"], "inner")
    members = materialize(
        lookup_join(
            group_members, unsettled.select("group", "id", "root"), ["group", "id"]
        ).withColumns(
            {"settled": F.isnull("root"), "cluster": F.coalesce("root", "main")}
        )
    )
    probes = members.filter("NOT settled").selectExpr(
        "*",
        "false AS is_target",
        "pmod(xxhash64(id), n_open_blocks) AS open_block",
        "explode(sequence(0, n_blocks - 1)) AS block",
    )
    targets = members.selectExpr(
        "*",
        "true AS is_target",
        "explode(sequence(0, n_open_blocks - 1)) AS open_block",
        "pmod(xxhash64(id), n_blocks) AS block",
    )
    return probes.unionByName(targets)


def _link_within_blocks(
    linker: LinkPredicateFactory, batches: tasks.Batches
) -> Iterator[tuple]:
    """Yield each block's spanning forest links, plus the unsettled members of multi-block groups."""
    for block in tasks.groups(batches, BLOCK):
        is_linked, clusters = linker(block), block["cluster"].to_numpy()
        roots = _build_spanning_forest(is_linked, clusters)
        yield from (
            (*link, None, None, None, None)
            for link in _merged_cluster_links(clusters, roots)
        )
        if (n_blocks := block["n_blocks"][0].as_py()) == 1:
            continue
        # A group's blocks have the same anchors in the same order, so all pick the same main anchor.
        anchor_roots = _build_spanning_forest(
            is_linked, clusters[: block["is_plain"].false_count]
        )
        is_unsettled = block["home"].to_numpy() == block["block"].to_numpy()
        main_cluster = None
        if len(anchor_roots):
            main_anchor = np.bincount(anchor_roots).argmax()
            is_unsettled = is_unsettled & (roots != roots[main_anchor])
            main_cluster = clusters.item(main_anchor)
        group = block["group"][0].as_py()
        block_share = n_blocks / block["n_members"][0].as_py()
        for row in np.flatnonzero(is_unsettled):
            yield block["id"][row].as_py(), clusters.item(
                roots[row]
            ), group, n_blocks, main_cluster, block_share


def _link_across_blocks(
    linker: LinkPredicateFactory, batches: tasks.Batches
) -> Iterator[tuple]:
    """Yield links between the per-block trees by comparing each tile's probes with its targets."""
    for tile in tasks.groups(batches, TILE):
        is_linked = linker(tile)
        ids = tile["id"].to_numpy()
        clusters = tile["cluster"].to_numpy()
        is_target = tile["is_target"].to_numpy(False)
        is_settled = tile["settled"].to_numpy(False)
        roots = _first_row_indices(clusters)
        for row in np.flatnonzero(~is_target):
            is_candidate = (
                is_target & (is_settled | (ids > ids[row])) & (roots != roots[row])
            )
            _union_linked_rows(roots, row, np.flatnonzero(is_candidate), is_linked)
        yield from _merged_cluster_links(clusters, roots)


def _build_spanning_forest(
    is_linked: LinkPredicate, clusters: np.ndarray
) -> np.ndarray:
    """Return the root index of each row, skipping comparisons between already connected rows."""
    roots = _first_row_indices(clusters)
    # Process small clusters first, so a bucket with one large cluster and a few outliers exits early.
    order = np.argsort(np.bincount(roots)[roots], kind="stable")
    for position, row in enumerate(order[:-1]):
        candidates = order[position:][roots[order[position:]] != roots[row]]
        if not len(candidates):
            break
        _union_linked_rows(roots, row, candidates, is_linked)
    return roots


def _first_row_indices(clusters: np.ndarray) -> np.ndarray:
    """Map each row to the index of the first row in its cluster."""
    first_rows: dict[int, int] = {}
    return np.array(
        [first_rows.setdefault(c, row) for row, c in enumerate(clusters.tolist())], int
    )


def _merged_cluster_links(
    clusters: np.ndarray, roots: np.ndarray
) -> set[tuple[int, int]]:
    """Return a ``(cluster, root)`` link for each cluster that was merged into another."""
    pairs = zip(clusters.tolist(), clusters[roots].tolist(), strict=True)
    return {(cluster, root) for cluster, root in pairs if cluster != root}


def _union_linked_rows(
    roots: np.ndarray, row: int, candidates: np.ndarray, is_linked: LinkPredicate
) -> None:
    """Merge the trees of the candidates linked to ``row`` into its tree, in place."""
    should_merge = np.zeros(len(roots), bool)
    should_merge[roots[candidates[is_linked(row, candidates)]]] = True
    roots[should_merge[roots]] = roots[row]
