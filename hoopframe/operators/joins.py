"""Join helpers that preserve parallelism when join keys are skewed."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopframe.columns import TEAM_SEASON

NAME_COLUMNS = {
    "team_id": "team_name",
    "opp_id": "opp_name",
    "w_team_id": "w_team_name",
    "l_team_id": "l_team_name",
}


def team_join_keys(id_col: str) -> dict[str, str]:
    """Return the ``lookup_join`` keys that match the team in ``id_col`` to a team-season table."""
    return {"season": "season", id_col: "team_id"}


OPPONENT_JOIN_KEYS = team_join_keys("opp_id")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Join a DataFrame with potentially skewed keys to a lookup table with few rows per key.

    Adaptive query execution splits a skewed join partition only if each side has its own shuffle
    and no downstream operator relies on the join's partitioning. A plain join to an aggregate on
    the same keys does not meet these requirements; packing the keys into one struct always does.
    No join hint is set, so the lookup table is broadcast only if Spark finds it small enough.

    Args:
        on: The shared join key columns, or a mapping from ``df`` columns to ``lookup_df`` columns.
        condition: An additional join predicate.
    """
    key_map = dict(on) if isinstance(on, Mapping) else {name: name for name in on}
    keyed_lookup = lookup_df.withColumn("_key", F.struct(*key_map.values())).drop(
        *key_map.values()
    )
    key_fields = ", ".join(
        f"{left_col} AS {right_col}" for left_col, right_col in key_map.items()
    )
    join_condition = F.expr(f"struct({key_fields}) = _key")
    if condition is not None:
        join_condition &= condition
    return df.join(keyed_lookup, join_condition, how).drop("_key")


def with_team_names(df: DataFrame, teams: DataFrame) -> DataFrame:
    """Add a team name column after each team id column. Unknown teams get a null name.

    Name columns already in ``df`` are reused without a join.
    """
    output_cols = []
    result = df
    for column in df.drop(*NAME_COLUMNS.values()).columns:
        output_cols.append(column)
        if name_col := NAME_COLUMNS.get(column):
            output_cols.append(name_col)
            if name_col not in df.columns:
                team_names = teams.selectExpr("team_id", f"team_name AS {name_col}")
                result = lookup_join(result, team_names, {column: "team_id"})
    return result.select(output_cols)


def join_both_teams(games: DataFrame, team_seasons: DataFrame) -> DataFrame:
    """Inner join ``team_seasons`` to each game's winner and loser, as ``w_*`` and ``l_*`` columns."""
    value_cols = [name for name in team_seasons.columns if name not in TEAM_SEASON]
    for side in ("w", "l"):
        renamed = team_seasons.withColumnsRenamed(
            {name: f"{side}_{name}" for name in value_cols}
        )
        games = lookup_join(games, renamed, team_join_keys(f"{side}_team_id"), "inner")
    return games
