"""Elo ratings with weekly rating periods."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopframe.columns import TEAM_SEASON
from hoopframe.functions.basketball import week_number
from hoopframe.operators.joins import OPPONENT_JOIN_KEYS, lookup_join
from hoopframe.operators.schedule import TEAM_OPPONENT_KEY
from hoopframe.sources.scratch import LoopState, materialize

STARTING_RATING = 1500.0
K_FACTOR = 40.0

# A lead of this many rating points makes a win ten times as likely as a loss.
ELO_SCALE = 400


def compute_elo_ratings(team_games: DataFrame, k_factor: float = K_FACTOR) -> DataFrame:
    """Compute each team's final and peak Elo rating per season.

    After each week, a rating changes by ``k_factor`` times the mean actual minus expected result.
    Weeks are processed sequentially; within a week, all teams and seasons are rated in parallel.
    """
    matchups = materialize(
        team_games.groupBy(
            *TEAM_OPPONENT_KEY, week_number("day_num").alias("week")
        ).agg(F.count("*").alias("played"), F.sum("win").alias("won")),
        partition_by="week",
    )
    state = LoopState(team_games.sparkSession)
    ratings = state.advance(
        matchups.groupBy(*TEAM_SEASON).agg(
            F.sum("played").alias("n_games"),
            F.lit(STARTING_RATING).alias("elo"),
            F.lit(STARTING_RATING).alias("peak_elo"),
        )
    )
    for (week,) in sorted(matchups.select("week").distinct().collect()):
        ratings = state.advance(
            _update_weekly_ratings(ratings, matchups.filter(f"week = {week}"), k_factor)
        )
    return ratings


def _update_weekly_ratings(
    ratings: DataFrame, matchups: DataFrame, k_factor: float
) -> DataFrame:
    joined = lookup_join(
        matchups, ratings.selectExpr(*TEAM_SEASON, "elo AS opp_elo"), OPPONENT_JOIN_KEYS
    )
    joined = lookup_join(
        joined, ratings.selectExpr(*TEAM_SEASON, "elo AS own_elo"), TEAM_SEASON
    )
    residuals = joined.selectExpr(
        *TEAM_SEASON,
        "played",
        f"won - played / (1 + pow(10, (opp_elo - own_elo) / {ELO_SCALE})) AS surprise",
    )
    updated_elo = F.max("elo") + k_factor * F.expr(
        "coalesce(sum(surprise) / sum(played), 0)"
    )
    return (
        residuals.unionByName(ratings, allowMissingColumns=True)
        .groupBy(*TEAM_SEASON)
        .agg(
            F.max("n_games").alias("n_games"),
            updated_elo.alias("elo"),
            F.greatest(F.max("peak_elo"), updated_elo).alias("peak_elo"),
        )
    )
