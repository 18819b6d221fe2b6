"""Convert games to team-games (one row per team per game) and add per-game metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopframe.columns import BOX_STATS
from hoopframe.functions.basketball import effective_fg_pct, opposite_venue, possessions

# Maps each shooting rate to its (made, attempted) stats.
SHOOTING_RATE_INPUTS = {
    "fg_pct": ("fgm", "fga"),
    "fg3_pct": ("fgm3", "fga3"),
    "ft_pct": ("ftm", "fta"),
}


def filter_before_day(games: DataFrame, cutoff_day: int) -> DataFrame:
    """Return the games played before ``cutoff_day``."""
    return games.filter(F.col("day_num") < cutoff_day)


def drop_same_team_games(games: DataFrame) -> DataFrame:
    """Keep only games whose winner and loser are different teams."""
    return games.filter("w_team_id <> l_team_id")


def to_team_games(games: DataFrame) -> DataFrame:
    """Explode each game into two rows, with team stats as ``team_*`` and opponent stats as ``opp_*``.

    Only the ``win`` flag is exploded, and each column uses it to select the winner's or loser's
    value. The input is therefore scanned once, and unused columns are pruned at the scan. Team
    names are included if present.
    """

    def team_expr(stat: str, alias: str) -> str:
        return f"IF(win = 1, w_{stat}, l_{stat}) AS {alias}"

    def opp_expr(stat: str, alias: str) -> str:
        return f"IF(win = 1, l_{stat}, w_{stat}) AS {alias}"

    name_exprs = [
        team_expr("team_name", "team_name"),
        opp_expr("team_name", "opp_name"),
    ]
    return (
        games.withColumn("l_loc", opposite_venue("w_loc"))
        .selectExpr("*", "explode(array(1, 0)) AS win")
        .selectExpr(
            "season",
            "day_num",
            team_expr("team_id", "team_id"),
            opp_expr("team_id", "opp_id"),
            *(name_exprs if "w_team_name" in games.columns else []),
            "win",
            team_expr("loc", "team_loc"),
            "num_ot",
            team_expr("score", "team_score"),
            opp_expr("score", "opp_score"),
            *[team_expr(stat, f"team_{stat}") for stat in BOX_STATS],
            *[opp_expr(stat, f"opp_{stat}") for stat in BOX_STATS],
        )
    )


def with_shooting_rates(team_games: DataFrame) -> DataFrame:
    """Add field goal, three-point and free throw shooting rates for the team and its opponent."""
    return team_games.withColumns(
        {
            f"{side}_{rate}": F.try_divide(f"{side}_{made}", f"{side}_{attempted}")
            for side in ("team", "opp")
            for rate, (made, attempted) in SHOOTING_RATE_INPUTS.items()
        }
    )


def with_efficiency(team_games: DataFrame, free_throw_weight: float) -> DataFrame:
    """Add possessions, pace, points per possession, effective FG percentage and turnover rate."""
    return team_games.withColumns(
        {
            f"{side}_poss": possessions(side, free_throw_weight)
            for side in ("team", "opp")
        }
    ).withColumns(
        {
            "team_oe": F.try_divide("team_score", "team_poss"),
            "team_de": F.try_divide("opp_score", "opp_poss"),
            "team_efg_pct": effective_fg_pct("team"),
            "team_to_rate": F.try_divide("team_to", "team_poss"),
            "pace": F.expr("(team_poss + opp_poss) / 2"),
        }
    )


def with_metrics(team_games: DataFrame, free_throw_weight: float) -> DataFrame:
    """Add all 13 per-game metrics. A metric is null if an operand is null or a divisor is zero."""
    return with_efficiency(with_shooting_rates(team_games), free_throw_weight)
