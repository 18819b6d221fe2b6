"""Connected components of a graph stored as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopframe.operators.joins import lookup_join
from hoopframe.sources.scratch import LoopState


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(id, root)`` for each non-root node, where ``root`` is its component's smallest id.

    Edges point from the larger id to the smaller. In each iteration, a node keeps only its smallest
    parent, reassigns its other edges to that parent and shortcuts to its grandparent, until every
    component is a star. This takes O(log^2 n) iterations at worst (Liu and Tarjan, 2019). A node's
    edges are only counted and joined, never collected, so high-degree nodes do not cause task skew.

    Args:
        edges: Undirected edges with their endpoints in ``id`` and ``root``, in either order.
    """
    edge_state = LoopState(edges.sparkSession)
    parent_state = LoopState(edges.sparkSession)
    while True:
        directed_edges = edges.selectExpr(
            "greatest(id, root) AS id", "least(id, root) AS root"
        )
        edges = edge_state.advance(directed_edges.filter("id <> root").distinct())
        min_parents = parent_state.advance(_non_star_min_parents(edges))
        if min_parents.isEmpty():
            return edges
        edges = lookup_join(
            edges, min_parents.toDF("node", "own_parent"), {"id": "node"}
        )
        edges = lookup_join(
            edges, min_parents.toDF("node", "grandparent"), {"root": "node"}
        ).selectExpr(
            "if(own_parent < root, own_parent, id) AS id",
            "coalesce(grandparent, root) AS root",
        )


def with_roots(components: DataFrame) -> DataFrame:
    """Add a row mapping each root to itself to the output of ``connected_components``."""
    return components.union(components.selectExpr("root AS id", "root").distinct())


def _non_star_min_parents(edges: DataFrame) -> DataFrame:
    """Return the smallest parent of each node that has a parent and at least one other edge."""
    return (
        edges.selectExpr("stack(2, id, root, root, bigint(NULL)) AS (node, parent)")
        .groupBy("node")
        .agg(F.min("parent").alias("parent"), F.count("*").alias("n_links"))
        .filter("parent IS NOT NULL AND n_links > 1")
        .drop("n_links")
    )
