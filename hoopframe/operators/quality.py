"""Data quality checks on the input tables: box-score rules, key audits and control totals."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopframe.columns import BOX_STATS, prefix_both_sides
from hoopframe.operators.games import SHOOTING_RATE_INPUTS
from hoopframe.operators.joins import lookup_join

SIDES = ("w", "l")
GAME_STAT_COLUMNS = prefix_both_sides(("score", *BOX_STATS), SIDES)

# Rule name -> SQL predicate that is true on violation. A null result is not a violation.
BOX_SCORE_RULES = {
    "same_team": "w_team_id = l_team_id",
    "winner_not_ahead": "w_score <= l_score",
    "bad_venue": "w_loc IS NULL OR w_loc NOT IN ('H', 'A', 'N')",
    "missing_value": " OR ".join(f"{column} IS NULL" for column in GAME_STAT_COLUMNS),
    "negative_value": f"least({', '.join(GAME_STAT_COLUMNS)}) < 0",
    "made_over_attempted": " OR ".join(
        f"{side}_{made} > {side}_{attempted}"
        for side in SIDES
        for made, attempted in SHOOTING_RATE_INPUTS.values()
    ),
    "points_mismatch": " OR ".join(
        f"{side}_score <> 2L * {side}_fgm + {side}_fgm3 + {side}_ftm" for side in SIDES
    ),
}

GAME_KEY_SQL = (
    "season",
    "day_num",
    "least(w_team_id, l_team_id) AS team_a",
    "greatest(w_team_id, l_team_id) AS team_b",
)

# Natural key of each input table, as SQL expressions.
TABLE_KEYS = {
    "games": GAME_KEY_SQL,
    "teams": ("team_id",),
    "rankings": ("season", "ranking_day_num", "system_name", "team_id"),
    "tourney_results": GAME_KEY_SQL,
    "tourney_seeds": ("season", "team_id"),
}
TEAM_ID_COLUMNS = ("team_id", "team_a", "team_b")

AUDITED_ROWS_PER_TASK = 500_000
# Without this minimum, Spark would run all single-partition audits together in one task.
MIN_AUDIT_TASKS = 2


def with_broken_rules(games: DataFrame) -> DataFrame:
    """Add ``broken_rules``, an array of violated rule names that is empty for valid games."""
    checks_sql = ", ".join(
        f"IF({predicate}, '{name}', NULL)"
        for name, predicate in BOX_SCORE_RULES.items()
    )
    return games.withColumn(
        "broken_rules", F.expr(f"array_compact(array({checks_sql}))")
    )


def count_rows_by_rule(valid_df: DataFrame, invalid_df: DataFrame) -> DataFrame:
    """Count rows per table, season and violated rule. Valid rows are counted under ``clean``."""
    rule_results = valid_df.selectExpr(
        "table_name", "season", "'clean' AS rule_name"
    ).unionByName(
        invalid_df.selectExpr(
            "table_name", "season", "explode(broken_rules) AS rule_name"
        )
    )
    return rule_results.groupBy("table_name", "season", "rule_name").agg(
        F.count("*").alias("n_rows")
    )


def audit_keys(df: DataFrame, key: tuple[str, ...], teams: DataFrame) -> DataFrame:
    """Return one row counting duplicate rows, conflicting keys and rows with unknown team IDs.

    Args:
        key: The table's key expressions from ``TABLE_KEYS``.
    """
    # Partition by row count: nearly all rows are distinct, so each task holds its whole input.
    # Sizing by compressed bytes, as scans and AQE do, would give each task many millions of rows.
    n_partitions = max(df.count() // AUDITED_ROWS_PER_TASK + 1, MIN_AUDIT_TASKS)
    key_columns = df.selectExpr(*key).columns
    keyed = df.selectExpr(*key, *df.drop(*key_columns).columns).repartition(
        n_partitions, *key_columns
    )
    distinct_rows = keyed.groupBy(*keyed.columns).agg(F.count("*").alias("n_rows"))
    key_counts = distinct_rows.groupBy(*key_columns).agg(
        F.sum("n_rows").alias("n_rows"), F.count("*").alias("n_variants")
    )
    id_columns = [name for name in key_counts.columns if name in TEAM_ID_COLUMNS]
    count_exprs = {
        "n_rows": "sum(n_rows)",
        "n_keys": "count(*)",
        "n_repeated_rows": "sum(n_rows - n_variants)",
        "n_conflicting_keys": "count_if(n_variants > 1)",
    }
    team_counts = key_counts.groupBy(*id_columns).agg(
        *[F.expr(f"{sql} AS {name}") for name, sql in count_exprs.items()]
    )
    for column in id_columns:
        known_teams = teams.selectExpr("team_id", f"true AS {column}_known")
        team_counts = lookup_join(team_counts, known_teams, {column: "team_id"})

    # Each group explodes to one row per unknown team, or a single row if it has none.
    # Sum only its first row to avoid double counting.
    unknown_ids_sql = ", ".join(
        f"IF({column}_known, NULL, {column})" for column in id_columns
    )
    exploded = team_counts.selectExpr(
        *count_exprs,
        f"posexplode_outer(array_compact(array({unknown_ids_sql}))) AS (position, unknown_id)",
    )
    return exploded.selectExpr(
        *[
            f"coalesce(sum(IF(position > 0, 0, {name})), 0) AS {name}"
            for name in count_exprs
        ],
        "coalesce(sum(IF(position = 0, n_rows, 0)), 0) AS n_unknown_team_rows",
        "count(DISTINCT unknown_id) AS n_unknown_teams",
    )


def compute_control_totals(df: DataFrame) -> DataFrame:
    """Compute each column's row count, null count and sum (of lengths, for string columns)."""
    struct_exprs = []
    for name, data_type in df.dtypes:
        value_sql = f"length({name})" if data_type == "string" else name
        struct_exprs.append(
            f"struct('{name}' AS column_name, count(*) AS n_rows,"
            f" count(*) - count({name}) AS n_nulls,"
            f" coalesce(sum(CAST({value_sql} AS decimal(38, 0))), 0) AS total)"
        )
    return df.selectExpr(f"array({', '.join(struct_exprs)}) AS entries").select(
        F.inline("entries")
    )


def union_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables that have the same columns, prepending a ``table_name`` column."""
    tagged_dfs = [
        df.select(F.lit(name).alias("table_name"), "*") for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, tagged_dfs)
