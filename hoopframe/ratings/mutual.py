"""Opponent-adjusted ratings, where each team's rating depends on those of all its opponents.

Each rating function expects both team-game rows of every game, excluding games of a team against
itself, and uses a proven error bound as its convergence criterion.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopframe.columns import TEAM_SEASON
from hoopframe.functions.basketball import margin, venue_sign
from hoopframe.functions.numeric import double_sql, sums
from hoopframe.operators.joins import OPPONENT_JOIN_KEYS, lookup_join
from hoopframe.operators.schedule import TEAM_OPPONENT_KEY, opponent_records
from hoopframe.ratings.fixed_point import Equations, solve
from hoopframe.sources.scratch import materialize

# Pseudo-games with an average result, which shrink small samples towards the mean.
PRIOR_GAMES = 4
SMOOTHED_GAME_COUNT_SQL = f"(n_games + {PRIOR_GAMES})"

# Games per season above which a team is high-degree, e.g. a catch-all id for non-league teams.
BUSY_GAMES = 10_000


def compute_margin_ratings(team_games: DataFrame, tolerance: float = 0.04) -> DataFrame:
    """Fit ratings in points whose differences best explain the margins, net of home advantage.

    Args:
        tolerance: Maximum absolute error of any rating, in points.
    """
    with_margins = team_games.withColumns(
        {"margin": margin(), "venue": venue_sign("team_loc")}
    )
    valid_games = with_margins.filter("margin IS NOT NULL")
    pairs = _aggregate_team_pairs(
        valid_games, lead=F.sum("margin"), venues=F.sum("venue")
    )
    records = _symmetrize_records(pairs, lead="-lead", venues="-venues")
    home_advantage = valid_games.groupBy("season").agg(
        F.expr("coalesce(avg(margin) FILTER (WHERE venue = 1), 0) AS home_edge")
    )
    totals = _aggregate_team_totals(records, "lead", "venues")
    teams = lookup_join(totals, home_advantage, ["season"]).selectExpr(
        *TEAM_SEASON,
        "n_games",
        "n_busy",
        "lead - home_edge * venues AS neutral_lead",
        f"neutral_lead / {SMOOTHED_GAME_COUNT_SQL} AS rating",
    )
    equations = Equations(
        terms={"opposition": "n_games * opp_rating"},
        updates={"rating": f"(neutral_lead + opposition) / {SMOOTHED_GAME_COUNT_SQL}"},
        error=_error_bound_sql("abs(rating_change)"),
        tolerance=tolerance,
        weight=SMOOTHED_GAME_COUNT_SQL,
    )
    solution = solve(teams, records.select(*TEAM_OPPONENT_KEY, "n_games"), equations)
    return solution.select(*TEAM_SEASON, "n_games", "rating")


def compute_adjusted_efficiency(
    metrics: DataFrame, tolerance: float = 9e-4
) -> DataFrame:
    """Estimate points scored and allowed per possession against an average opponent.

    Args:
        tolerance: Maximum relative error of any value.
    """
    valid_games = metrics.filter("team_poss > 0 AND opp_poss > 0").dropna(
        subset=["team_oe", "team_de"]
    )
    pairs = _aggregate_team_pairs(
        valid_games, offence=F.sum("team_oe"), defence=F.sum("team_de")
    )
    records = _symmetrize_records(pairs, offence="defence", defence="offence")
    league_means = records.groupBy("season").agg(
        F.expr("sum(offence) / sum(n_games) AS par")
    )
    totals = _aggregate_team_totals(records, "offence", "defence")
    teams = lookup_join(totals, league_means, ["season"]).selectExpr(
        "*",
        f"par + (offence - n_games * par) / {SMOOTHED_GAME_COUNT_SQL} AS adj_oe",
        f"par + (defence - n_games * par) / {SMOOTHED_GAME_COUNT_SQL} AS adj_de",
    )
    error = _error_bound_sql("greatest(abs(adj_oe_change), abs(adj_de_change))")
    equations = Equations(
        terms={
            "defences_met": "n_games * opp_adj_de",
            "offences_met": "n_games * opp_adj_oe",
        },
        updates={
            "adj_oe": f"par + (offence - defences_met) / {SMOOTHED_GAME_COUNT_SQL}",
            "adj_de": f"par + (defence - offences_met) / {SMOOTHED_GAME_COUNT_SQL}",
        },
        error=f"{error} / greatest(min(least(abs(adj_oe), abs(adj_de))), 1e-4)",
        tolerance=tolerance,
        weight=SMOOTHED_GAME_COUNT_SQL,
    )
    solution = solve(teams, records.select(*TEAM_OPPONENT_KEY, "n_games"), equations)
    return solution.select(*TEAM_SEASON, "n_games", "adj_oe", "adj_de")


def compute_pagerank_ratings(
    team_games: DataFrame, damping: float = 0.85, tolerance: float = 9e-4
) -> DataFrame:
    """Compute PageRank, where each loss passes an equal share of the loser's rating to the winner.

    Unbeaten teams (dangling nodes) distribute their rating uniformly, which only rescales a season.
    That term is therefore omitted, and each season is normalised to sum to 1 at the end. In this
    form the maximum residual bounds the relative error, and normalisation at most doubles it.

    Args:
        tolerance: Maximum relative error of any rating.
    """
    wins = opponent_records(team_games.filter("win = 1")).withColumn(
        "n_wins", F.col("n_games")
    )
    totals = (
        _symmetrize_records(wins, n_wins="0")
        .groupBy(*TEAM_SEASON)
        .agg(*sums(["n_wins"]), F.expr("sum(n_games - n_wins) AS n_losses"))
    )
    # Solve for the share per loss (``part``), so the edges do not need each team's loss count.
    teams = (
        materialize(totals)
        .withColumn("n_parts", F.expr("greatest(n_losses, 1)"))
        .withColumn("part", 1 / (1 - damping) / F.col("n_parts"))
    )
    equations = Equations(
        terms={"credit": "n_wins * opp_part"},
        updates={"part": f"(1 + {double_sql(damping)} * credit) / n_parts"},
        error="2 * max(abs(part_change) * n_parts)",
        tolerance=tolerance,
        weight="pow(n_parts, 2) / (n_wins + 1)",
    )
    # Only winners receive contributions, so winless teams get a zero-weight self-loop.
    self_loops = teams.filter("n_wins = 0").selectExpr(
        *TEAM_SEASON, "team_id AS opp_id", "n_wins"
    )
    solution = solve(teams, wins.drop("n_games").unionByName(self_loops), equations)
    season_totals = solution.groupBy("season").agg(
        F.expr("sum(part * n_parts) AS total")
    )
    return lookup_join(solution, season_totals, ["season"]).selectExpr(
        *TEAM_SEASON, "n_wins", "n_losses", "part * n_parts / total AS rating"
    )


def compute_bradley_terry_strengths(
    team_games: DataFrame, tolerance: float = 5e-3
) -> DataFrame:
    """Fit Bradley-Terry strengths, where ``s`` beats ``t`` with probability ``s / (s + t)``.

    A prior of one win and one loss against strength 1 keeps every estimate finite. Each update
    uses the ratio of a team's wins to its losses, each weighted by the probability of the opposite
    outcome (Newman, 2023). The update is damped because all teams are updated simultaneously.

    Args:
        tolerance: Maximum relative difference between any team's expected and actual wins.
    """
    pairs = _aggregate_team_pairs(team_games, n_wins=F.sum("win"))
    records = _symmetrize_records(pairs, n_wins="n_games - n_wins")
    teams = (
        records.groupBy(*TEAM_SEASON)
        .agg(*sums(["n_games", "n_wins"]))
        .withColumn("log_s", F.expr("ln((n_wins + 1) / (n_games - n_wins + 1))"))
    )
    weighted_wins = "(surprising_wins + 1 / (1 + exp(log_s)))"
    weighted_losses = "(surprising_losses + 1 / (1 + exp(-log_s)))"
    equations = Equations(
        terms={
            "surprising_wins": "n_wins / (1 + exp(own_log_s - opp_log_s))",
            "surprising_losses": "(n_games - n_wins) / (1 + exp(opp_log_s - own_log_s))",
        },
        updates={"log_s": f"log_s + 0.75D * ln({weighted_wins} / {weighted_losses})"},
        error=f"max(abs({weighted_wins} - {weighted_losses}) / (n_wins + 1))",
        tolerance=tolerance,
        uses_own_values=True,
    )
    solution = solve(teams, records, equations)
    return solution.selectExpr(
        *TEAM_SEASON, "n_games", "n_wins", "exp(log_s) AS strength"
    )


def _aggregate_team_pairs(team_games: DataFrame, **aggregations: Column) -> DataFrame:
    """Materialize one record per team pair and season, from the lower team id's perspective."""
    return opponent_records(team_games.filter("team_id < opp_id"), **aggregations)


def _symmetrize_records(records: DataFrame, **opponent_exprs: str) -> DataFrame:
    """Emit each record from both teams' perspectives, given SQL for the columns that differ."""
    swapped = {"team_id": "opp_id", "opp_id": "team_id", **opponent_exprs}
    columns = {
        name: F.expr(f"IF(is_own, {name}, {opp_sql})")
        for name, opp_sql in swapped.items()
    }
    exploded = records.selectExpr("*", "explode(array(true, false)) AS is_own")
    return exploded.withColumns(columns).drop("is_own")


def _aggregate_team_totals(records: DataFrame, *metric_cols: str) -> DataFrame:
    """Sum each team's ``n_games``, metrics and games against high-degree teams (``n_busy``)."""
    totals = materialize(
        records.groupBy(*TEAM_SEASON).agg(*sums(["n_games", *metric_cols]))
    )
    high_degree = materialize(
        totals.filter(F.col("n_games") > BUSY_GAMES).select(*TEAM_SEASON)
    )
    games_vs_high_degree = (
        lookup_join(records, high_degree, OPPONENT_JOIN_KEYS, "left_semi")
        .groupBy(*TEAM_SEASON)
        .agg(F.sum("n_games").alias("n_busy"))
    )
    return totals.join(games_vs_high_degree, list(TEAM_SEASON), "left").fillna(
        {"n_busy": 0}
    )


def _error_bound_sql(abs_change: str) -> str:
    """Build a SQL aggregate that bounds the error of any value, given its absolute change.

    The system is diagonally dominant by a margin of ``PRIOR_GAMES``, so the error is at most the
    maximum residual divided by that margin.

    A high-degree team's residual grows with its game count, so that bound alone needs more
    iterations as the league grows. Its games against regular teams give a second bound: its error
    exceeds their maximum error by at most its residual per such game. That excess propagates to a
    regular team once for each game against a high-degree team.
    """
    residual = f"{abs_change} * {SMOOTHED_GAME_COUNT_SQL}"
    is_high_degree = f"n_games > {BUSY_GAMES}"
    excess = f"max(IF({is_high_degree}, {residual} / ({SMOOTHED_GAME_COUNT_SQL} - n_busy), 0))"
    propagated_excess = (
        f"{excess} * (max(IF({is_high_degree}, 0, n_busy)) + {PRIOR_GAMES})"
    )
    max_regular_residual = f"max(IF({is_high_degree}, 0, {residual}))"
    return f"least(max({residual}), {max_regular_residual} + {propagated_excess}) / {PRIOR_GAMES}"
