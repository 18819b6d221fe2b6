"""Schedule-based metrics: strength of schedule, common opponents and head-to-head records.

Each metric first aggregates to one row per team and opponent, so repeated matchups add no cost
after the first aggregation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopframe.columns import TEAM_SEASON
from hoopframe.functions.basketball import game_key, margin
from hoopframe.operators.joins import (
    OPPONENT_JOIN_KEYS,
    team_join_keys,
    lookup_join,
    join_both_teams,
)
from hoopframe.sources.scratch import materialize

TEAM_OPPONENT_KEY = (*TEAM_SEASON, "opp_id")
MATCHUP_KEY = ("season", "w_team_id", "l_team_id")


def opponent_records(team_games: DataFrame, **totals: Column) -> DataFrame:
    """Materialize ``n_games`` and the given aggregates per team, opponent and season."""
    agg_exprs = [total.alias(name) for name, total in totals.items()]
    return materialize(
        team_games.groupBy(*TEAM_OPPONENT_KEY).agg(
            F.count("*").alias("n_games"), *agg_exprs
        )
    )


def compute_leave_out_scoring(team_games: DataFrame) -> DataFrame:
    """Compute mean scoring differentials relative to opponents' averages against other teams."""
    totals = {
        "scored": F.expr("coalesce(sum(team_score), 0)"),
        "n_scored": F.count("team_score"),
        "allowed": F.expr("coalesce(sum(opp_score), 0)"),
        "n_allowed": F.count("opp_score"),
    }
    records = _with_opponent_totals(opponent_records(team_games, **totals), *totals)
    differentials = records.withColumns(
        {
            "scored_gap": F.expr(
                "try_divide(scored, n_scored)"
                " - try_divide(opp_allowed - scored, opp_n_allowed - n_scored)"
            ),
            "allowed_gap": F.expr(
                "try_divide(opp_scored - allowed, opp_n_scored - n_allowed)"
                " - try_divide(allowed, n_allowed)"
            ),
        }
    )
    return differentials.groupBy(*TEAM_SEASON).agg(
        F.sum("n_games").alias("n_games"),
        _weighted_mean("scored_gap", "n_scored").alias("points_scored_diff"),
        _weighted_mean("allowed_gap", "n_allowed").alias("points_allowed_diff"),
    )


def schedule_strength(team_games: DataFrame) -> DataFrame:
    """Compute team, opponent and opponents' opponent win rates, and their 1:2:1 weighted mean.

    Each opponent's win rate excludes its games against the team itself.
    """
    records = opponent_records(team_games, wins=F.sum("win"))
    leave_out_win_rate = F.expr(
        "try_divide(opp_wins - (n_games - wins), opp_n_games - n_games)"
    )
    win_rates = materialize(
        _with_opponent_totals(records, "n_games", "wins")
        .withColumn("rate_elsewhere", leave_out_win_rate)
        .groupBy(*TEAM_SEASON)
        .agg(
            F.expr("sum(wins) / sum(n_games) AS win_rate"),
            _weighted_mean("rate_elsewhere", "n_games").alias("opp_win_rate"),
        )
    )
    opp_opp_win_rates = (
        lookup_join(records, win_rates.drop("win_rate"), OPPONENT_JOIN_KEYS)
        .groupBy(*TEAM_SEASON)
        .agg(_weighted_mean("opp_win_rate", "n_games").alias("opp_opp_win_rate"))
    )
    return win_rates.join(opp_opp_win_rates, list(TEAM_SEASON)).withColumn(
        "rating_index", F.expr("(win_rate + 2 * opp_win_rate + opp_opp_win_rate) / 4")
    )


def compute_common_opponent_stats(
    team_games: DataFrame, matchups: DataFrame
) -> DataFrame:
    """Compute both teams' win rate and mean margin against their common opponents.

    Each matchup expands the team with fewer opponents, then joins to the other team's records.
    This limits join fan-out when one team has a very large number of opponents.
    """
    records = opponent_records(
        team_games, wins=F.sum("win"), lead=F.sum(margin()), n_scored=F.count(margin())
    ).selectExpr(*TEAM_OPPONENT_KEY, "struct(n_games, wins, lead, n_scored) AS record")
    distinct_matchups = matchups.select(*MATCHUP_KEY).distinct()

    opponent_counts = records.groupBy(*TEAM_SEASON).agg(F.count("*").alias("size"))
    oriented_matchups = join_both_teams(distinct_matchups, opponent_counts).selectExpr(
        *MATCHUP_KEY,
        "IF(w_size <= l_size, w_team_id, l_team_id) AS team_id",
        "IF(w_size <= l_size, l_team_id, w_team_id) AS other_id",
    )
    common_opponents = lookup_join(
        lookup_join(oriented_matchups, records, TEAM_SEASON, "inner"),
        records.withColumnRenamed("record", "other_record"),
        {**team_join_keys("other_id"), "opp_id": "opp_id"},
        "inner",
    )

    agg_exprs = [F.count("*").alias("n_common")]
    for side in ("w", "l"):
        record_sql = f"IF(team_id = {side}_team_id, record, other_record)"
        agg_exprs += [
            F.expr(
                f"sum({record_sql}.wins) / sum({record_sql}.n_games) AS {side}_win_rate"
            ),
            F.expr(
                f"try_divide(sum({record_sql}.lead), sum({record_sql}.n_scored)) AS {side}_margin"
            ),
        ]
    matchup_stats = common_opponents.groupBy(*MATCHUP_KEY).agg(*agg_exprs)
    return distinct_matchups.join(matchup_stats, list(MATCHUP_KEY), "left").fillna(
        {"n_common": 0}
    )


def compute_head_to_head_records(
    games: DataFrame, tourney_results: DataFrame
) -> DataFrame:
    """Compute the all-time record of each team pair that has met. ``team_a`` is the lower ID."""
    all_games = games.withColumn("in_tourney", F.lit(False)).unionByName(
        tourney_results.withColumn("in_tourney", F.lit(True))
    )
    a_won = F.col("w_team_id") == F.col("team_a")
    return (
        all_games.withColumns(game_key())
        .filter("team_a < team_b")
        .groupBy("team_a", "team_b")
        .agg(
            F.count_if(a_won).alias("a_wins"),
            F.count_if(~a_won).alias("b_wins"),
            F.count_if("in_tourney").alias("n_tourney_games"),
            F.avg(F.when(a_won, margin("w", "l")).otherwise(margin("l", "w"))).alias(
                "a_margin"
            ),
            F.min("season").alias("first_season"),
            F.max("season").alias("last_season"),
            F.expr(
                "max(struct(season, day_num, w_team_id)).w_team_id AS last_winner_id"
            ),
        )
    )


def _with_opponent_totals(records: DataFrame, *columns: str) -> DataFrame:
    """Add the opponent's season total of each column as ``opp_<column>``."""
    totals = records.groupBy(*TEAM_SEASON).agg(
        *[F.sum(c).alias(f"opp_{c}") for c in columns]
    )
    return lookup_join(records, totals, OPPONENT_JOIN_KEYS)


def _weighted_mean(value: str, weight: str) -> Column:
    return F.expr(
        f"try_divide(sum({value} * {weight}), sum({weight}) FILTER (WHERE {value} IS NOT NULL))"
    )
