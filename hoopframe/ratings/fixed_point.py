"""Fixed-point solver for equations in which each team's values depend on its opponents' values.

Each season's teams are hashed into blocks, and a block's values are packed into arrays. Edges are
partitioned once, by their team's block. In each iteration, a block receives only the values of the
opponents that its edges reference. This is the iteration's only shuffle: it holds at most one
number per edge and unknown, and all terms are summed within the team's partition.

Plain fixed-point iteration converges slowly when a few teams mostly play each other. Each
iteration therefore starts from the weighted combination of recent iterates that minimises the
residual (Anderson acceleration; Walker and Ni, 2011). The mixing weights need only a few sums,
which are collected as observed metrics while the iterate is written.
"""

import logging
import math
from collections.abc import Iterable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from hoopframe.columns import TEAM_SEASON
from hoopframe.functions.numeric import double_sql
from hoopframe.sources.scratch import LoopHistory, materialize

log = logging.getLogger(__name__)

ANDERSON_HISTORY_SIZE = 8
MAX_STEPS = 500

LINKS_PER_BLOCK = 2_500_000
# Maximum edges packed into one row for a block pair, even for a high-degree team.
LINKS_PER_KEY = 10_000
MIN_LINKS_PER_TASK = 100_000

BLOCK_PAIR_KEY = ("block", "opp_block")
# Fields stored for each unknown in each iteration.
ITERATE_FIELDS = ("result", "change")


@dataclass(frozen=True)
class Equations:
    """A system of equations as SQL expressions.

    Attributes:
        terms: Named per-edge expressions, summed by team. A term can reference the edge's columns
            and ``opp_<unknown>``, plus ``own_<unknown>`` if ``uses_own_values`` is set.
        updates: The next value of each unknown, computed from the team's columns and those sums.
        error: An aggregate that bounds the error of the current values. It can also reference
            ``<unknown>_change``, the next value minus the current one.
        tolerance: The convergence threshold for ``error``.
        weight: The weight of a team's residuals in Anderson mixing; constant across iterations.
    """

    terms: Mapping[str, str]
    updates: Mapping[str, str]
    error: str
    tolerance: float
    weight: str = "1"
    uses_own_values: bool = False


@dataclass(frozen=True)
class _Blocks:
    """Cached DataFrames of arrays, all partitioned by ``block`` into ``n_tasks`` partitions.

    Attributes:
        teams: The block's teams sorted by id; ``place`` is a team's index in that order.
        routes: Routing table with the indices (``places``) of the teams each ``opp_block`` needs.
        links: The edges to an ``opp_block``: their attributes, the team's ``place``, and
            ``opp_place``, the opponent's index in the values received from that block.
    """

    teams: DataFrame
    routes: DataFrame
    links: DataFrame
    n_tasks: int


def solve(
    teams: DataFrame, edges: DataFrame, equations: Equations, max_steps: int = MAX_STEPS
) -> DataFrame:
    """Return ``teams`` with the initial values of the unknowns replaced by converged values.

    Args:
        teams: Exactly one row per team and season in ``edges``, and no other rows.
        edges: Materialized rows, one per team, season and opponent that the team depends on.
            Every team needs at least one edge, which may be a self-loop.

    Raises:
        ArithmeticError: The solver did not converge. A partial result is never returned.
    """
    edge_counts = dict(
        edges.dropna(subset="season").groupBy("season").count().collect()
    )
    if not edge_counts:
        return teams
    unknowns = list(equations.updates)
    with ExitStack() as cleanup:
        blocks = _partition_into_blocks(teams, edges, edge_counts, cleanup)
        initial_state = blocks.teams.selectExpr(
            "block",
            *[f"{u} AS {u}_{field}" for u in unknowns for field in ITERATE_FIELDS],
        )
        history = cleanup.enter_context(
            LoopHistory(initial_state, "block", blocks.n_tasks)
        )
        solution = _iterate(blocks, history, equations, max_steps).select(
            "block", *unknowns
        )
        ratings = _unpack_blocks(_join_by_block(blocks.teams.drop(*unknowns), solution))
        return materialize(ratings.select(teams.columns))


def _partition_into_blocks(
    teams: DataFrame,
    edges: DataFrame,
    edge_counts: Mapping[int, int],
    cleanup: ExitStack,
) -> _Blocks:
    """Pack teams and edges into cached blocks, sized from the per-season edge counts."""
    block_counts = [math.ceil(n / LINKS_PER_BLOCK) for n in edge_counts.values()]
    # Extra partitions reduce hash collisions between blocks.
    n_tasks = min(
        3 * sum(block_counts), math.ceil(sum(edge_counts.values()) / MIN_LINKS_PER_TASK)
    )

    def season_lookup_sql(values: Iterable[int]) -> str:
        return f"map({', '.join(f'{season}, {n}' for season, n in zip(edge_counts, values))})[season]"

    def block_id(team_col: str) -> Column:
        offset = season_lookup_sql(accumulate(block_counts, initial=0))
        return F.expr(
            f"{offset} + pmod(xxhash64({team_col}), {season_lookup_sql(block_counts)})"
        )

    def assign_blocks(df: DataFrame) -> DataFrame:
        partitioned = df.withColumn("block", block_id("team_id")).repartition(
            n_tasks, "block"
        )
        return _with_block_positions(partitioned)

    def sort_and_cache(df: DataFrame) -> DataFrame:
        cached = df.sortWithinPartitions("block").persist()
        cleanup.callback(cached.unpersist)
        cached.count()  # Spark only uses a cache's partitioning once the cache is materialized.
        return cached

    opponent_window = Window.partitionBy(*BLOCK_PAIR_KEY).orderBy("opp_id")
    fields = ["place", "opp_place", *edges.drop(*TEAM_SEASON, "opp_id").columns]
    packed_edges = sort_and_cache(
        assign_blocks(edges)
        .withColumn("opp_block", block_id("opp_id"))
        .select(
            "*",
            (F.dense_rank().over(opponent_window) - 1).alias("opp_place"),
            F.ceil(F.row_number().over(opponent_window) / LINKS_PER_KEY).alias("piece"),
        )
        .groupBy(*BLOCK_PAIR_KEY, "piece")
        .agg(
            F.collect_list(F.struct(*fields)).alias("links"),
            F.collect_set("opp_id").alias("ids"),
        )
        .select(*BLOCK_PAIR_KEY, "ids", *[f"links.{name}" for name in fields])
    )
    packed_teams = sort_and_cache(
        _pack_blocks(assign_blocks(teams), ["place", *teams.columns])
    )
    routes = sort_and_cache(_build_routing_table(packed_teams, packed_edges, n_tasks))
    return _Blocks(packed_teams, routes, packed_edges.drop("ids"), n_tasks)


def _build_routing_table(teams: DataFrame, edges: DataFrame, n_tasks: int) -> DataFrame:
    """Map the opponent ``ids`` of the packed edges to their indices in the opponents' block."""
    requested = edges.selectExpr("opp_block AS block", "block AS opp_block", "ids")
    all_teams = teams.selectExpr("block", "NULL AS opp_block", "team_id AS ids")
    combined = requested.unionByName(all_teams).repartition(n_tasks, "block")
    return (
        _with_block_positions(
            combined.select(*BLOCK_PAIR_KEY, F.explode("ids").alias("team_id"))
        )
        .dropna(subset="opp_block")
        .groupBy(*BLOCK_PAIR_KEY)
        .agg(F.expr("sort_array(collect_set(place)) AS places"))
    )


def _with_block_positions(df: DataFrame) -> DataFrame:
    """Add ``place``, the team's index in its block. ``df`` must include all the block's teams."""
    block_window = Window.partitionBy("block").orderBy("team_id")
    return df.withColumn("place", F.dense_rank().over(block_window) - 1)


def _iterate(
    blocks: _Blocks, history: LoopHistory, equations: Equations, max_steps: int
) -> DataFrame:
    """Iterate until convergence, reading recent iterates and residuals into a ring buffer."""
    unknowns = list(equations.updates)
    state = blocks.teams.select("block", *unknowns)
    gram = np.zeros((ANDERSON_HISTORY_SIZE, ANDERSON_HISTORY_SIZE))
    for step in range(max_steps):
        slot, n_slots = step % ANDERSON_HISTORY_SIZE, min(
            step + 1, ANDERSON_HISTORY_SIZE
        )
        products_sql = ", ".join(
            _inner_product_sql(
                equations, "change" if other_slot == slot else f"change_{other_slot}"
            )
            for other_slot in range(n_slots)
        )
        observation = Observation()
        updated = _apply_equations(blocks, state, equations).observe(
            observation, F.expr(f"array({equations.error}, {products_sql}) AS sums")
        )
        history.append(
            step,
            _pack_blocks(
                updated, [f"{u}_{field}" for u in unknowns for field in ITERATE_FIELDS]
            ),
        )

        error, *inner_products = observation.get["sums"]
        log.debug("Step %d leaves an error of %g", step + 1, error)
        if error <= equations.tolerance:
            return state
        if not math.isfinite(error):
            break
        gram[slot, :n_slots] = gram[:n_slots, slot] = inner_products
        iterates = history.read(range(step + 1 - n_slots, step + 1))
        state = _mix_recent_iterates(
            iterates, unknowns, _solve_mixing_weights(gram[:n_slots, :n_slots])
        )
    raise ArithmeticError(f"The ratings did not settle within {max_steps} steps")


def _apply_equations(
    blocks: _Blocks, state: DataFrame, equations: Equations
) -> DataFrame:
    """Apply the equations once, returning a row per team with each unknown's result and change."""
    unknowns = list(equations.updates)
    sums = _sum_edge_terms(blocks, state.select("block", *unknowns), equations)
    teams = _unpack_blocks(
        _join_by_block(_join_by_block(blocks.teams.drop(*unknowns), state), sums)
    )
    return teams.selectExpr(
        "*",
        *[f"{update} AS {u}_result" for u, update in equations.updates.items()],
        *[f"({update}) - {u} AS {u}_change" for u, update in equations.updates.items()],
    )


def _sum_edge_terms(
    blocks: _Blocks, values: DataFrame, equations: Equations
) -> DataFrame:
    """Sum the terms over each team's edges and pack the sums by block."""

    def gather_exprs(index_col: str, src_prefix: str, dst_prefix: str) -> list[str]:
        return [
            f"transform({index_col}, i -> {src_prefix}{u}[i]) AS {dst_prefix}{u}"
            for u in equations.updates
        ]

    messages = _join_by_block(blocks.routes, values).selectExpr(
        "block AS sender", "opp_block AS block", *gather_exprs("places", "", "sent_")
    )
    # A direct equality filter would become a second join key and reshuffle the edges.
    joined = _join_by_block(
        blocks.links, messages.repartition(blocks.n_tasks, "block")
    ).filter("opp_block - sender = 0")
    columns = [
        *blocks.links.drop("opp_block").columns,
        *gather_exprs("opp_place", "sent_", "opp_"),
    ]
    if equations.uses_own_values:
        joined = _join_by_block(joined, values)
        columns += gather_exprs("place", "", "own_")
    sums = (
        _unpack_blocks(joined.selectExpr(*columns))
        .groupBy("block", "place")
        .agg(
            *[
                F.expr(f"sum({term}) AS {name}")
                for name, term in equations.terms.items()
            ]
        )
    )
    return _pack_blocks(sums, list(equations.terms))


def _join_by_block(left: DataFrame, right: DataFrame) -> DataFrame:
    """Sort-merge join on ``block``, reusing the existing partitioning and avoiding a broadcast."""
    return left.join(right.hint("merge"), "block")


def _pack_blocks(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Collect the columns into arrays ordered by ``place``, one row per block."""
    fields = ", ".join(dict.fromkeys(["place", *columns]))
    teams = F.expr(f"sort_array(collect_list(struct({fields}))) AS teams")
    return (
        df.groupBy("block").agg(teams).select("block", *[f"teams.{c}" for c in columns])
    )


def _unpack_blocks(packed: DataFrame) -> DataFrame:
    """Explode the array columns into one row per index, keeping ``block``."""
    columns = ", ".join(name for name in packed.columns if name != "block")
    return packed.selectExpr("block", f"inline(arrays_zip({columns}))")


def _inner_product_sql(equations: Equations, suffix: str) -> str:
    """Build SQL for the weighted inner product of current residuals and ``<unknown>_<suffix>``."""
    terms = " + ".join(f"{u}_change * {u}_{suffix}" for u in equations.updates)
    return f"sum(({equations.weight}) * ({terms}))"


def _solve_mixing_weights(gram: np.ndarray) -> np.ndarray:
    """Solve for the mixing weights that sum to 1 and minimise the combined residual."""
    norms = np.sqrt(np.diag(gram))
    cosines = gram / np.outer(norms, norms) + 1e-12 * np.eye(len(norms))
    weights = np.linalg.solve(cosines, 1 / norms) / norms
    return weights / weights.sum()


def _mix_recent_iterates(
    iterates: DataFrame, unknowns: Sequence[str], weights: np.ndarray
) -> DataFrame:
    """Return the weighted sum of the recent iterates and each slot's residuals, per block."""
    slots = range(len(weights))
    names = [f"{u}_{field}" for u in unknowns for field in ITERATE_FIELDS]
    block_history = iterates.groupBy("block").agg(
        F.expr(
            f"sort_array(collect_list(struct(step % {ANDERSON_HISTORY_SIZE}, {', '.join(names)}))) AS slots"
        )
    )
    columns = [
        f"slots[{slot}].{name} AS {name}_{slot}" for name in names for slot in slots
    ]
    return block_history.selectExpr("block", *columns).selectExpr(
        "block",
        *[
            f"transform({u}_result_0, (x, i) -> {_weighted_sum_sql(u, weights)}) AS {u}"
            for u in unknowns
        ],
        *[f"{u}_change_{slot}" for u in unknowns for slot in slots],
    )


def _weighted_sum_sql(unknown: str, weights: np.ndarray) -> str:
    return " + ".join(
        f"{double_sql(w)} * {unknown}_result_{k}[i]" for k, w in enumerate(weights)
    )
