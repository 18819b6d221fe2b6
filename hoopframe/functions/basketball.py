"""Box-score formulas. A ``side`` is a column prefix such as ``team``, ``opp``, ``w`` or ``l``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hoopframe.functions.numeric import double_sql

DAYS_PER_WEEK = 7


def possessions(side: str, free_throw_weight: float) -> Column:
    """Estimate possessions as FGA - offensive rebounds + turnovers + weighted FTA."""
    return F.expr(
        f"double({side}_fga) - {side}_or + {side}_to + {double_sql(free_throw_weight)} * {side}_fta"
    )


def effective_fg_pct(side: str) -> Column:
    """Compute effective field goal percentage, weighting made three-pointers by 1.5."""
    return F.expr(f"try_divide({side}_fgm + 0.5D * {side}_fgm3, {side}_fga)")


def margin(side: str = "team", other_side: str = "opp") -> Column:
    """Compute the scoring margin of ``side`` over ``other_side``."""
    return F.expr(f"bigint({side}_score) - {other_side}_score")


def opposite_venue(venue: str) -> Column:
    """Return the opponent's venue code, or null unless the input is exactly H, A or N."""
    return F.expr(
        f"CASE {venue} WHEN 'H' THEN 'A' WHEN 'A' THEN 'H' WHEN 'N' THEN 'N' END"
    )


def venue_sign(venue: str) -> Column:
    """Encode the venue as 1 for home, -1 for away and 0 for neutral or unknown."""
    return F.expr(f"CASE {venue} WHEN 'H' THEN 1 WHEN 'A' THEN -1 ELSE 0 END")


def week_number(day: str) -> Column:
    """Convert a day number to a zero-based week of the season."""
    return F.expr(f"int(floor({day} / {DAYS_PER_WEEK}))")


def seed_number(seed_code: str) -> Column:
    """Extract the first integer in a seed code (``X16a`` -> 16); null if absent or on overflow."""
    return F.expr(f"try_cast(regexp_extract({seed_code}, '[0-9]+', 0) AS bigint)")


def game_key() -> dict[str, Column]:
    """Return the two team ids in ascending order. With season and day, they form the game key."""
    return {
        "team_a": F.least("w_team_id", "l_team_id"),
        "team_b": F.greatest("w_team_id", "l_team_id"),
    }
