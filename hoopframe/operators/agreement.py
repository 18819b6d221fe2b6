"""Pairwise agreement between rating systems on the teams that both rank.

A self-join would produce one row per team and system pair. Instead, each block of teams is
pivoted into a team-by-system matrix and reduced to one row of partial aggregates per pair.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopframe.sources.scratch import materialize

ROWS_PER_BLOCK = 100_000
SYSTEM_PAIR_KEY = ("season", "system_a", "system_b")

# The spread columns are sums of squares and cross products of deviations from the block means.
BLOCK_SCHEMA = (
    "season int, system_a string, system_b string, n bigint, gaps double,"
    " total_a double, total_b double, spread_a double, spread_b double, joint_spread double"
)


def pairwise_rank_agreement(
    rankings: DataFrame, rows_per_block: int = ROWS_PER_BLOCK
) -> DataFrame:
    """Return the shared team count, mean absolute rank difference and correlation per system pair.

    Args:
        rankings: One non-null ``rank`` per season, system and team.
    """
    pair_window = Window.partitionBy(*SYSTEM_PAIR_KEY)
    mean_deltas = {
        f"shift_{side}": F.col(f"total_{side}") / F.col("n")
        - F.sum(f"total_{side}").over(pair_window) / F.sum("n").over(pair_window)
        for side in ("a", "b")
    }
    co_moment = F.expr("sum(joint_spread + n * shift_a * shift_b)")
    sum_squares_product = F.expr(
        "sum(spread_a + n * pow(shift_a, 2)) * sum(spread_b + n * pow(shift_b, 2))"
    )
    return (
        _block_sums(materialize(rankings), rows_per_block)
        .withColumns(mean_deltas)
        .groupBy(*SYSTEM_PAIR_KEY)
        .agg(
            F.sum("n").alias("n_teams"),
            F.expr("sum(gaps) / sum(n) AS mean_abs_gap"),
            F.try_divide(co_moment, F.sqrt(sum_squares_product)).alias("correlation"),
        )
    )


def _block_sums(rankings: DataFrame, rows_per_block: int) -> DataFrame:
    def aggregate_block(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        pivoted = block.pivot(index="team_id", columns="system_name", values="rank")
        ranks, partial_aggs = pivoted.to_numpy(float), []
        for index, system in enumerate(pivoted.columns):
            a, b = ranks[:, [index]], ranks[:, index + 1 :]
            both_ranked = ~np.isnan(a + b)
            a, b = np.where(both_ranked, a, 0), np.where(both_ranked, b, 0)
            n = both_ranked.sum(axis=0)
            deviations_a, deviations_b = (
                both_ranked * (side - side.sum(axis=0) / n.clip(1)) for side in (a, b)
            )
            terms = {
                "gaps": np.abs(a - b),
                "total_a": a,
                "total_b": b,
                "spread_a": deviations_a**2,
                "spread_b": deviations_b**2,
                "joint_spread": deviations_a * deviations_b,
            }
            pair_keys = {
                "season": key[0],
                "system_a": system,
                "system_b": pivoted.columns[index + 1 :],
            }
            sums = {name: term.sum(axis=0) for name, term in terms.items()}
            partial_aggs.append(pd.DataFrame({**pair_keys, "n": n, **sums})[n > 0])
        return pd.concat(partial_aggs)

    (max_season_rows,) = rankings.groupBy("season").count().agg(F.max("count")).first()
    n_blocks = math.ceil((max_season_rows or 1) / rows_per_block)
    blocks = rankings.groupBy("season", F.pmod(F.xxhash64("team_id"), F.lit(n_blocks)))
    return blocks.applyInPandas(aggregate_block, BLOCK_SCHEMA)
