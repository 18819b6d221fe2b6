"""Column name constants, in schema order."""

TEAM_SEASON = ("season", "team_id")
TEAM_GAME = ("season", "day_num", "team_id", "opp_id", "win")

# Field goals, three-pointers and free throws made and attempted, offensive and defensive rebounds,
# assists, turnovers, steals, blocks and fouls.
BOX_STATS = tuple("fgm fga fgm3 fga3 ftm fta or dr ast to stl blk pf".split())

# BOX_STATS with each shooting percentage inserted after its attempts column.
BOX_STATS_AND_RATES = tuple(
    "fgm fga fg_pct fgm3 fga3 fg3_pct ftm fta ft_pct or dr ast to stl blk pf".split()
)


def prefix_both_sides(
    names: tuple[str, ...], sides: tuple[str, str] = ("team", "opp")
) -> tuple[str, ...]:
    """Return the column names prefixed with the first side, then with the second."""
    return tuple(f"{side}_{name}" for side in sides for name in names)


SCORES = ("team_score", "opp_score")
SHOOTING_RATES = prefix_both_sides(("fg_pct", "fg3_pct", "ft_pct"))
EFFICIENCY_METRICS = (
    "team_poss",
    "opp_poss",
    "team_oe",
    "team_de",
    "team_efg_pct",
    "team_to_rate",
    "pace",
)
GAME_METRICS = (*SHOOTING_RATES, *EFFICIENCY_METRICS)
AVERAGED_STATS = (*SCORES, *prefix_both_sides(BOX_STATS_AND_RATES), *EFFICIENCY_METRICS)

SCORING_DIFFS = ("points_scored_diff", "points_allowed_diff")
EFFICIENCY_DIFFS = ("oe_diff", "de_diff")
DIFFERENTIALS = (
    *SCORING_DIFFS,
    *(f"{stat}_diff" for stat in BOX_STATS),
    *EFFICIENCY_DIFFS,
)
# Team-game statistics used to compute the differentials.
COMPARED_STATS = (
    *SCORES,
    *(f"team_{stat}" for stat in BOX_STATS),
    "team_oe",
    "team_de",
)

VENUE_WIN_RATES = ("win_rate", "home_win_rate", "away_win_rate", "neutral_win_rate")
WIN_RATES = (*VENUE_WIN_RATES, "last10_win_rate", "vs_top_win_rate")

# Order matters: when two features are highly correlated, the later one is dropped.
FEATURES = (
    "seed_number",
    *WIN_RATES,
    "sel_rank",
    *SCORES,
    *prefix_both_sides(BOX_STATS_AND_RATES),
    *DIFFERENTIALS,
)
LABEL = "tourney_wins"
FEATURE_TABLE = (*TEAM_SEASON, "team_name", *FEATURES, LABEL)

# Missing values in these features are imputed with the column mean; all others are zero-filled.
MEAN_IMPUTED_COLUMNS = ("team_fg_pct", "team_fg3_pct", "team_ft_pct", "sel_rank")
