"""Season averages and opponent-adjusted team strength metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopframe.columns import (
    AVERAGED_STATS,
    BOX_STATS,
    DIFFERENTIALS,
    SCORES,
    SCORING_DIFFS,
    TEAM_SEASON,
    prefix_both_sides,
)
from hoopframe.functions.basketball import effective_fg_pct, possessions
from hoopframe.functions.numeric import means, sums
from hoopframe.operators.joins import OPPONENT_JOIN_KEYS, lookup_join
from hoopframe.operators.ordering import with_cumulative_counts

# team_x_oppavg is the opponent's own season average; opp_x_oppavg is the average it allows.
# The two defensive differentials subtract from the average, so positive is better for them too.
DIFFERENTIAL_FORMULAS = {
    "points_scored_diff": "team_score - opp_score_oppavg",
    "points_allowed_diff": "team_score_oppavg - opp_score",
    **{f"{stat}_diff": f"team_{stat} - opp_{stat}_oppavg" for stat in BOX_STATS},
    "oe_diff": "team_oe - team_de_oppavg",
    "de_diff": "team_oe_oppavg - team_de",
}

FOUR_FACTOR_STATS = prefix_both_sides(("fgm", "fga", "fgm3", "fta", "or", "dr", "to"))


def compute_season_means(
    team_games: DataFrame, columns: Sequence[str] = AVERAGED_STATS
) -> DataFrame:
    """Compute the unweighted mean of per-game stats for each team and season, ignoring nulls."""
    return team_games.groupBy(*TEAM_SEASON).agg(*means(columns))


def with_opponent_averages(team_games: DataFrame, averages: DataFrame) -> DataFrame:
    """Add each of the opponent's season averages as ``<column>_oppavg``."""
    rename_map = {
        name: f"{name}_oppavg" for name in averages.columns if name not in TEAM_SEASON
    }
    return lookup_join(
        team_games, averages.withColumnsRenamed(rename_map), OPPONENT_JOIN_KEYS
    )


def with_differentials(
    enriched_games: DataFrame, names: Sequence[str] = DIFFERENTIALS
) -> DataFrame:
    """Add the differentials between each team-game's stats and its ``*_oppavg`` columns."""
    return enriched_games.withColumns(
        {name: F.expr(DIFFERENTIAL_FORMULAS[name]) for name in names}
    )


def with_scoring_differentials(team_games: DataFrame) -> DataFrame:
    """Add only the two scoring differentials, which do not require box-score stats."""
    enriched_games = with_opponent_averages(
        team_games, compute_season_means(team_games, SCORES)
    )
    return with_differentials(enriched_games, SCORING_DIFFS)


def adjusted_scoring(team_games: DataFrame) -> DataFrame:
    """Compute the game count, win rate and mean scoring differentials per team and season."""
    return (
        with_scoring_differentials(team_games)
        .groupBy(*TEAM_SEASON)
        .agg(
            F.count("*").alias("n_games"),
            F.avg("win").alias("win_rate"),
            F.avg("points_scored_diff").alias("scored_diff"),
            F.avg("points_allowed_diff").alias("allowed_diff"),
        )
    )


def compute_season_over_season_change(
    team_seasons: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute each column's change from the previous season, omitting teams absent that season."""
    team_window = Window.partitionBy("team_id").orderBy("season")
    change_exprs = [
        F.try_subtract(name, F.lag(name).over(team_window)).alias(f"{name}_change")
        for name in ("season", *columns)
    ]
    changes = team_seasons.select(*TEAM_SEASON, *change_exprs)
    return changes.filter("season_change = 1").drop("season_change")


def compute_four_factors(team_games: DataFrame, free_throw_weight: float) -> DataFrame:
    """Compute team and opponent shooting, turnover, rebounding and free-throw rates per season.

    Rates use season totals. Games missing any input stat are dropped, so all cover the same games.
    """
    totals = (
        team_games.dropna(subset=FOUR_FACTOR_STATS)
        .groupBy(*TEAM_SEASON)
        .agg(F.count("*").alias("n_games"), *sums(FOUR_FACTOR_STATS))
    )
    factors = {}
    for side, other_side in (("team", "opp"), ("opp", "team")):
        factors |= {
            f"{side}_efg_pct": effective_fg_pct(side),
            f"{side}_to_rate": F.try_divide(
                f"{side}_to", possessions(side, free_throw_weight)
            ),
            f"{side}_or_share": F.expr(
                f"try_divide({side}_or, {side}_or + {other_side}_dr)"
            ),
            f"{side}_ft_rate": F.try_divide(f"{side}_fta", f"{side}_fga"),
        }
    return totals.withColumns(factors).drop(*FOUR_FACTOR_STATS)


def compute_efficiency_standings(
    metrics: DataFrame, tourney_teams: DataFrame
) -> DataFrame:
    """Rank teams by net efficiency within each season and flag those in the tournament field."""
    net_efficiency = (
        compute_season_means(metrics, ("team_oe", "team_de"))
        .selectExpr(*TEAM_SEASON, "team_oe - team_de AS net_efficiency")
        .filter("net_efficiency IS NOT NULL")
        .join(
            tourney_teams.withColumn("in_field", F.lit(True)), list(TEAM_SEASON), "left"
        )
    )
    return with_cumulative_counts(
        net_efficiency, ["season"], "net_efficiency"
    ).selectExpr(
        *TEAM_SEASON,
        "net_efficiency",
        "n_total - n_before - n + 1 AS standing",
        "n_before / n_total AS share_below",
        "in_field IS NOT NULL AS in_field",
    )
