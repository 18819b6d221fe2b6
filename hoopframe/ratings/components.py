"""Connected components of the graph of teams linked by games."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopframe.columns import TEAM_SEASON
from hoopframe.functions.basketball import game_key
from hoopframe.operators.joins import lookup_join
from hoopframe.sources.scratch import LoopState, materialize

SEASON_GROUP_KEY = ("season", "group_id")


def find_connected_components(games: DataFrame) -> DataFrame:
    """Return each team's component id (the minimum team id) and component size per season.

    Each team starts in its own group. In each iteration, every group selects the group with the
    lowest hash among itself and its neighbours. Groups with the same target are merged and their
    internal edges are dropped. This shrinks the graph by a constant factor on average, so even a
    long chain takes O(log n) iterations (randomised contraction; Boegeholz, Brand and Todor, 2020).
    """
    pairs = (
        games.withColumns(game_key()).select("season", "team_a", "team_b").distinct()
    )
    edges = materialize(pairs)
    merge_targets = materialize(_find_merge_targets(edges, step=0))
    teams = merge_targets.selectExpr(
        "season", "group_id AS team_id", "target AS group_id"
    )
    team_state, edge_state, target_state = (
        LoopState(games.sparkSession) for _ in range(3)
    )
    for step in count(1):
        edges = edge_state.advance(_contract_edges(edges, merge_targets))
        if edges.isEmpty():
            break
        merge_targets = target_state.advance(_find_merge_targets(edges, step))
        teams_with_targets = lookup_join(teams, merge_targets, SEASON_GROUP_KEY)
        teams = team_state.advance(
            teams_with_targets.selectExpr(
                *TEAM_SEASON, "coalesce(target, group_id) AS group_id"
            )
        )
    components = teams.groupBy(*SEASON_GROUP_KEY).agg(
        F.min("team_id").alias("component_id"), F.count("*").alias("component_size")
    )
    return lookup_join(teams, components, SEASON_GROUP_KEY).drop("group_id")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "season", "stack(2, team_a, team_b, team_b, team_a) AS (group_id, neighbour)"
    )


def _find_merge_targets(edges: DataFrame, step: int) -> DataFrame:
    """Find each linked group's merge ``target`` by following the lowest-hash pointer twice."""
    own_priority, neighbour_priority = (
        f"struct(xxhash64({step}, {name}) AS priority, {name} AS id)"
        for name in ("group_id", "neighbour")
    )
    target = F.expr(f"min(least({own_priority}, {neighbour_priority})).id AS target")
    first_hop = _symmetrize_edges(edges).groupBy(*SEASON_GROUP_KEY).agg(target)
    via = first_hop.withColumnRenamed("target", "via")
    return lookup_join(via, first_hop, {"season": "season", "via": "group_id"}).drop(
        "via"
    )


def _contract_edges(edges: DataFrame, merge_targets: DataFrame) -> DataFrame:
    for side in ("a", "b"):
        side_targets = merge_targets.withColumnRenamed("target", side)
        edges = lookup_join(
            edges, side_targets, {"season": "season", f"team_{side}": "group_id"}
        )
    return (
        edges.filter("a <> b")
        .selectExpr("season", "least(a, b) AS team_a", "greatest(a, b) AS team_b")
        .distinct()
    )
