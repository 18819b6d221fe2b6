"""Team form metrics: win rates, recent games, streaks, home-court advantage and pregame form."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopframe.columns import TEAM_SEASON, WIN_RATES
from hoopframe.functions.basketball import margin
from hoopframe.functions.numeric import sums
from hoopframe.operators.joins import OPPONENT_JOIN_KEYS, lookup_join
from hoopframe.operators.ordering import top_n_per_group, with_running_totals

TEAM_DAY = (*TEAM_SEASON, "day_num")

# Sort key for a team's games. There is no game id, so opponent and result break ties within a day.
GAME_ORDER = ("day_num", "opp_id", "win")

# Maps each venue win rate to the SQL predicate that selects its team-games.
VENUE_SPLITS = {
    "win_rate": "true",
    "home_win_rate": "team_loc = 'H'",
    "away_win_rate": "team_loc = 'A'",
    "neutral_win_rate": "team_loc = 'N'",
}

# Maps each form metric to the per-game column it averages.
FORM_MEANS = {
    "win_rate": "win",
    "points_for": "team_score",
    "points_against": "opp_score",
    "efficiency": "team_oe",
}


def split_win_rates(
    team_games: DataFrame, splits: dict[str, str] = VENUE_SPLITS
) -> DataFrame:
    """Compute each team's win rate per split in one aggregation. Empty splits default to 0."""
    return team_games.groupBy(*TEAM_SEASON).agg(
        *[
            F.expr(f"coalesce(avg(win) FILTER (WHERE {predicate}), 0) AS {name}")
            for name, predicate in splits.items()
        ]
    )


def with_top_opponent_flag(team_games: DataFrame, top_teams: DataFrame) -> DataFrame:
    """Add ``opp_is_top``: whether the opponent is among that season's top teams."""
    top_flags = top_teams.select(*TEAM_SEASON, F.lit(True).alias("opp_is_top"))
    return lookup_join(team_games, top_flags, OPPONENT_JOIN_KEYS).fillna(
        {"opp_is_top": False}
    )


def latest_games(
    team_games: DataFrame, n: int, tie_breaks: tuple[str, ...] = ()
) -> DataFrame:
    """Return each team's last ``n`` games of the season; ``recency`` is 1 for the latest."""
    order_by = [F.desc(name) for name in (*GAME_ORDER, *tie_breaks)]
    return top_n_per_group(team_games, TEAM_SEASON, order_by, n, "recency")


def recent_win_rate(team_games: DataFrame, n: int) -> DataFrame:
    """Compute each team's win rate over its last ``n`` games of the season."""
    recent_games = latest_games(team_games.select(*TEAM_SEASON, *GAME_ORDER), n)
    return recent_games.groupBy(*TEAM_SEASON).agg(F.avg("win").alias("last10_win_rate"))


def win_percentages(
    team_games: DataFrame, top_teams: DataFrame, n_recent_games: int
) -> DataFrame:
    """Compute six win rates per team-season: overall, by venue, recent and against top teams."""
    flagged = with_top_opponent_flag(
        team_games.select(*TEAM_SEASON, "opp_id", "team_loc", "win"), top_teams
    )
    return (
        split_win_rates(flagged, {**VENUE_SPLITS, "vs_top_win_rate": "opp_is_top"})
        .join(recent_win_rate(team_games, n_recent_games), list(TEAM_SEASON), "left")
        .select(*TEAM_SEASON, *WIN_RATES)
    )


def streaks(team_games: DataFrame) -> DataFrame:
    """Compute each team's longest win and loss streaks and its final streak (negative if losing).

    This is a gaps-and-islands problem: wins share a streak if and only if the same number of losses
    precedes them, and vice versa. Running totals therefore serve as streak ids, and no task needs
    all of a team's games.
    """
    results = team_games.groupBy(*TEAM_SEASON, *GAME_ORDER).agg(
        F.sum("win").alias("wins"), F.expr("sum(1 - win) AS losses")
    )
    streak_lengths = (
        with_running_totals(results, TEAM_SEASON, GAME_ORDER, ["wins", "losses"])
        .groupBy(
            *TEAM_SEASON,
            "win",
            F.expr("IF(win = 1, losses_before, wins_before) AS run"),
        )
        .agg(
            F.expr("sum(wins + losses) AS length"),
            F.expr("min(wins_before + losses_before) AS games_before"),
        )
    )
    return streak_lengths.groupBy(*TEAM_SEASON).agg(
        F.sum("length").alias("n_games"),
        F.count("*").alias("n_streaks"),
        F.expr("max(IF(win = 1, length, 0)) AS longest_win_streak"),
        F.expr("max(IF(win = 0, length, 0)) AS longest_loss_streak"),
        F.expr("max_by(IF(win = 1, length, -length), games_before) AS closing_streak"),
    )


def home_court_advantage(team_games: DataFrame) -> DataFrame:
    """Compute half the difference between mean home and away margins per team-season, with totals.

    A null season or team marks a total over that column. The totals are rolled up from the
    team-seasons, so each game is aggregated only once.
    """
    agg_exprs = {
        "n_home": "count_if(team_loc = 'H')",
        "n_away": "count_if(team_loc = 'A')",
        "home_wins": "sum(win) FILTER (WHERE team_loc = 'H')",
        "home_lead": "sum(margin) FILTER (WHERE team_loc = 'H')",
        "away_lead": "sum(margin) FILTER (WHERE team_loc = 'A')",
    }
    return (
        team_games.withColumn("margin", margin())
        .filter("margin IS NOT NULL AND team_loc IN ('H', 'A')")
        .groupBy(*TEAM_SEASON)
        .agg(*[F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()])
        .cube(*TEAM_SEASON)
        .agg(*sums(agg_exprs))
        .selectExpr(
            *TEAM_SEASON,
            "n_home",
            "n_away",
            "try_divide(home_wins, n_home) AS home_win_rate",
            "try_divide(home_lead, n_home) AS home_margin",
            "try_divide(away_lead, n_away) AS away_margin",
        )
        .withColumn("advantage", F.expr("(home_margin - away_margin) / 2"))
    )


def pregame_means(team_games: DataFrame, metric_cols: dict[str, str]) -> DataFrame:
    """Compute season-to-date means for each team and game day, excluding that day's games.

    Games are pre-aggregated by day, so each window partition has at most one row per day.

    Args:
        metric_cols: Mapping from output column name to the per-game column to average.
    """
    day_window = Window.partitionBy(*TEAM_SEASON).orderBy("day_num")

    def sum_prior_days(column: str) -> Column:
        return F.sum(column).over(day_window.rowsBetween(Window.unboundedPreceding, -1))

    daily_totals = team_games.groupBy(*TEAM_DAY).agg(
        F.count("*").alias("n_games"),
        *[F.sum(column).alias(f"sum_{name}") for name, column in metric_cols.items()],
        *[F.count(column).alias(f"n_{name}") for name, column in metric_cols.items()],
    )
    return daily_totals.select(
        *TEAM_DAY,
        F.coalesce(sum_prior_days("n_games"), F.lit(0)).alias("n_prior"),
        *[
            F.try_divide(sum_prior_days(f"sum_{c}"), sum_prior_days(f"n_{c}")).alias(c)
            for c in metric_cols
        ],
        F.try_subtract("day_num", F.lag("day_num").over(day_window)).alias("rest_days"),
    )


def pregame_recent_win_rate(team_games: DataFrame, n: int) -> DataFrame:
    """Compute each team's rolling win rate over the ``n`` games before each game day.

    Only the last ``n`` games of a day can affect later days, so each window partition is limited
    to ``n`` rows per day.
    """
    order_by = [F.desc("opp_id"), F.desc("win")]
    games = top_n_per_group(
        team_games.select(*TEAM_SEASON, *GAME_ORDER), TEAM_DAY, order_by, n, "place"
    )
    season_window = Window.partitionBy(*TEAM_SEASON).orderBy("day_num", F.desc("place"))
    return (
        games.withColumn(
            "last10_win_rate", F.avg("win").over(season_window.rowsBetween(-n, -1))
        )
        .withColumn("previous_day", F.lag("day_num").over(season_window))
        .filter("previous_day IS DISTINCT FROM day_num")
        .select(*TEAM_DAY, "last10_win_rate")
    )


def pregame_form(metrics: DataFrame, n_recent_games: int) -> DataFrame:
    """Compute each team's point-in-time form per game day, using only results from earlier days."""
    return (
        pregame_means(metrics, FORM_MEANS)
        .join(pregame_recent_win_rate(metrics, n_recent_games), list(TEAM_DAY))
        .select(*TEAM_DAY, "n_prior", *FORM_MEANS, "last10_win_rate", "rest_days")
    )
