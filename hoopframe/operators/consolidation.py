"""Deduplicate stored games, delivered files and corrections to one canonical record per game."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopframe.functions.basketball import game_key
from hoopframe.operators.quality import with_broken_rules
from hoopframe.operators.updates import GAME_KEY
from hoopframe.sources.game_files import GAME_COLUMNS

VERSION_COLUMNS = (*GAME_COLUMNS, "is_void")
KEYED_VERSION_COLUMNS = tuple(dict.fromkeys((*GAME_KEY, *VERSION_COLUMNS)))


def game_versions(
    games: DataFrame, delivered_games: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return one row per distinct game version, with ``n_reports`` and its highest-priority source.

    The output is partitioned by game, so ``rank_versions`` needs no additional shuffle.
    """
    reports = updates.withColumn("source_table", F.lit("game_updates"))
    for source_name, source_df in {
        "games": games,
        "game_files": delivered_games,
    }.items():
        tagged = source_df.withColumns(
            {"source_table": F.lit(source_name), "is_void": F.lit(False)}
        )
        reports = reports.unionByName(tagged, allowMissingColumns=True)
    priority_fields = "issued_at, update_id, source_table = 'games' AS is_stored, source_table, num_ot"
    by_game = reports.withColumns(game_key()).repartition(*GAME_KEY)
    versions = by_game.groupBy(*KEYED_VERSION_COLUMNS).agg(
        F.count("*").alias("n_reports"),
        F.expr(f"max(struct({priority_fields})) AS origin"),
    )
    return with_broken_rules(versions).selectExpr(
        *KEYED_VERSION_COLUMNS,
        "n_reports",
        "origin.*",
        "size(broken_rules) = 0 AS is_clean",
    )


def rank_versions(versions: DataFrame) -> DataFrame:
    """Add each version's rank within its game (``place``), per-game counts and ``is_withdrawn``.

    The latest update takes precedence. Without one, versions that pass the quality rules rank
    first, then stored games rank ahead of delivered files. Remaining ties are broken by ascending
    column values, so the result does not depend on input order.
    """
    precedence = [
        *map(F.desc_nulls_last, ("issued_at", "update_id", "is_clean", "is_stored")),
        *map(F.asc_nulls_last, GAME_COLUMNS),
    ]
    rank_window = Window.partitionBy(*GAME_KEY).orderBy(*precedence)
    game_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return versions.select(
        *VERSION_COLUMNS,
        *("num_ot", "source_table", "update_id", "is_clean", "n_reports"),
        F.row_number().over(rank_window).alias("place"),
        F.sum("n_reports").over(game_window).alias("n_game_reports"),
        F.count_if(~F.col("is_void")).over(game_window).alias("n_versions"),
        F.first("is_void").over(game_window).alias("is_withdrawn"),
    )


def select_canonical_versions(ranked: DataFrame) -> DataFrame:
    """Return each game's top-ranked version, even if void, with report and version counts."""
    return ranked.filter("place = 1").selectExpr(
        *VERSION_COLUMNS,
        "num_ot",
        "source_table",
        "is_clean",
        "n_game_reports AS n_reports",
        "n_versions",
    )


def select_rejected_versions(ranked: DataFrame) -> DataFrame:
    """Return void and superseded versions, with a ``reason`` of ``overruled`` or ``withdrawn``."""
    reason = F.expr("IF(is_withdrawn, 'withdrawn', 'overruled') AS reason")
    return ranked.filter("is_void OR place > 1").select(
        *VERSION_COLUMNS, "source_table", "update_id", "n_reports", reason
    )
