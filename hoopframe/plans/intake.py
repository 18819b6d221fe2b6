"""Ingestion jobs: parse source files, validate the data and apply corrections."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from hoopframe.columns import TEAM_SEASON
from hoopframe.operators import consolidation, games, quality, strength, updates
from hoopframe.settings import DEFAULT_SETTINGS, Settings
from hoopframe.sources import files
from hoopframe.sources.csv_files import OPTIONAL_COLUMNS, load_league
from hoopframe.sources.game_files import GAME_COLUMNS, parse_lines
from hoopframe.sources.league import (
    League,
    filter_by_seasons,
    read_table,
    get_distinct_seasons,
    get_table_path,
)
from hoopframe.sources.schemas import LEAGUE_TABLE_SCHEMAS
from hoopframe.sources.scratch import materialize, resolve_output_dir, scratch_scope
from hoopframe.sources.season_table import SeasonTable

PARSED_GAMES_TABLE = "parsed_games"
QUARANTINED_LINES_TABLE = "quarantined_lines"
CLEAN_GAMES_TABLE = "clean_games"
QUARANTINED_GAMES_TABLE = "quarantined_games"
GAME_LEDGER_TABLE = "game_ledger"
ADJUSTED_SCORING_TABLE = "adjusted_scoring"
EXCLUDED_GAMES_TABLE = "set_aside_games"
# Matches the input table name, so other jobs can use the output directory as their input.
CONSOLIDATED_GAMES_FILE = "games.parquet"


def compute_league_control_totals(league: League) -> DataFrame:
    """Compute per-column control totals for the five tables, for reconciliation with the source."""
    return quality.union_tables(
        {
            name: quality.compute_control_totals(league.open_table(name))
            for name in LEAGUE_TABLE_SCHEMAS
        }
    )


@scratch_scope()
def import_league(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    seasons: Collection[int] | None = None,
) -> DataFrame:
    """Convert the five source CSV files to Parquet input tables and return their control totals.

    Raises an error if a table already exists in the output directory; tables are never overwritten.
    """
    league = load_league(spark, input_dir, seasons, OPTIONAL_COLUMNS)
    for name in LEAGUE_TABLE_SCHEMAS:
        league.open_table(name).write.parquet(get_table_path(output_dir, name))
    return compute_league_control_totals(League.read(spark, output_dir))


def open_ledger(source_games: DataFrame, output_dir: str) -> SeasonTable:
    """Open the game ledger, initializing it from the source games if it does not exist."""
    ledger = SeasonTable(source_games.sparkSession, output_dir, GAME_LEDGER_TABLE)
    if not ledger.exists():
        ledger.write(updates.new_ledger(source_games))
    return ledger


def merge_into_ledger(ledger: SeasonTable, updates_df: DataFrame) -> None:
    """Upsert updates into the ledger, rewriting only the affected season partitions."""
    ledger.update_seasons(
        lambda df: updates.apply_updates(df, updates_df),
        get_distinct_seasons(updates_df),
    )


def parse_game_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw box-score files, write valid lines as games and quarantine invalid lines."""
    lines = materialize(parse_lines(read_table(spark, data_dir, "game_files")))
    target_dir = resolve_output_dir(spark, output_dir)
    SeasonTable(spark, target_dir, PARSED_GAMES_TABLE).write(
        _quarantine_invalid_lines(lines, target_dir)
    )
    return lines.drop("raw_text")


@scratch_scope()
def consolidate_game_sources(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge stored games, raw files and corrections, and write one quality-checked row per game.

    Malformed lines are quarantined; superseded versions and voided games go to a separate table.
    Each row includes its source table, a data quality flag, and the number of reports and
    distinct versions of the game.
    """
    target_dir = resolve_output_dir(spark, output_dir)
    if files.resolve(spark, target_dir)[1] == files.resolve(spark, data_dir)[1]:
        raise ValueError(
            "The output folder must differ from the one whose games are read"
        )
    lines = materialize(parse_lines(read_table(spark, data_dir, "game_files")))
    stored_df, updates_df = (
        read_table(spark, data_dir, name) for name in ("games", "game_updates")
    )
    parsed_df = _quarantine_invalid_lines(lines, target_dir)
    versions = consolidation.game_versions(stored_df, parsed_df, updates_df)
    ranked_df = materialize(consolidation.rank_versions(versions))
    canonical_df = consolidation.select_canonical_versions(ranked_df)
    rejected_df = consolidation.select_rejected_versions(ranked_df)
    SeasonTable(spark, target_dir, EXCLUDED_GAMES_TABLE).write(rejected_df)
    active_df = canonical_df.filter("NOT is_void").drop("is_void")
    saved_df = SeasonTable(spark, target_dir, CONSOLIDATED_GAMES_FILE).write(active_df)
    return saved_df.select(
        *GAME_COLUMNS, "source_table", "is_clean", "n_reports", "n_versions"
    )


def validate_box_scores(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write valid and invalid games to separate tables and count rows per validation rule."""
    league = League.read(spark, data_dir, settings.seasons)
    checked_df = quality.with_broken_rules(
        quality.union_tables(
            {"games": league.games, "tourney_results": league.tourney_results}
        )
    )
    target_dir = resolve_output_dir(spark, output_dir)
    valid_df = checked_df.filter("size(broken_rules) = 0").drop("broken_rules")
    invalid_df = checked_df.filter("size(broken_rules) > 0")
    return quality.count_rows_by_rule(
        SeasonTable(spark, target_dir, CLEAN_GAMES_TABLE).write(valid_df),
        SeasonTable(spark, target_dir, QUARANTINED_GAMES_TABLE).write(invalid_df),
    )


def input_key_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count duplicate rows, conflicting keys and unknown teams in each of the five input tables."""
    league = League.read(spark, data_dir, settings.seasons)
    return quality.union_tables(
        {
            name: quality.audit_keys(league.open_table(name), key, league.teams)
            for name, key in quality.TABLE_KEYS.items()
        }
    )


def merge_game_updates(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge the correction feed into the stored games and return the current, non-voided games.

    Idempotent: rerunning on the same directory, even after an interruption, does not lose or
    duplicate rows.
    """
    ledger = open_ledger(
        read_table(spark, data_dir, "games"), resolve_output_dir(spark, output_dir)
    )
    updates_df = filter_by_seasons(
        read_table(spark, data_dir, "game_updates"), settings.seasons
    )
    merge_into_ledger(ledger, updates_df)
    return updates.current_games(ledger.read(settings.seasons)).drop("update_id")


def refresh_adjusted_stats(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally refresh adjusted scoring from the corrections and return old and new values.

    Correcting a game changes the baseline for every opponent of its two teams, so each affected
    season is fully recomputed. Other seasons are neither recomputed nor rewritten.
    Old values come from the stored table. If it does not exist, it is first initialized from
    the uncorrected games.
    """
    league = League.read(spark, data_dir, settings.seasons)
    updates_df = league.open_table("game_updates")
    table = SeasonTable(
        spark, resolve_output_dir(spark, output_dir), ADJUSTED_SCORING_TABLE
    )
    if not table.exists():
        table.write(
            _compute_adjusted_scoring(read_table(spark, data_dir, "games"), settings)
        )
    old_df = materialize(table.read(settings.seasons))

    affected_seasons = get_distinct_seasons(updates_df)
    corrected_df = updates.apply_updates(
        updates.new_ledger(league.only(affected_seasons).games), updates_df
    )
    table.write_seasons(
        _compute_adjusted_scoring(updates.current_games(corrected_df), settings),
        affected_seasons,
    )

    def nest_as_struct(df: DataFrame, alias: str) -> DataFrame:
        return df.selectExpr(*TEAM_SEASON, f"struct(*) AS {alias}")

    new_df = table.read(settings.seasons)
    return (
        nest_as_struct(old_df, "old")
        .join(nest_as_struct(new_df, "new"), list(TEAM_SEASON), "full")
        .selectExpr(
            *TEAM_SEASON,
            "coalesce(old.n_games, 0) AS old_games",
            "coalesce(new.n_games, 0) AS new_games",
            "old.scored_diff AS old_scored_diff",
            "new.scored_diff AS new_scored_diff",
            "old.allowed_diff AS old_allowed_diff",
            "new.allowed_diff AS new_allowed_diff",
        )
    )


def _quarantine_invalid_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write invalid lines to the quarantine table and return the valid lines as games."""
    invalid_df = lines.filter("status <> 'ok'").select(
        "file_id", "line_no", "status", "raw_text"
    )
    path = files.register_output_path(
        lines.sparkSession, output_dir, QUARANTINED_LINES_TABLE
    )
    invalid_df.write.parquet(path, mode="overwrite")
    return lines.filter("status = 'ok'").drop("status", "raw_text")


def _compute_adjusted_scoring(games_df: DataFrame, settings: Settings) -> DataFrame:
    pre_cutoff_df = games.filter_before_day(games_df, settings.cutoff_day)
    return strength.adjusted_scoring(games.to_team_games(pre_cutoff_df))
