"""Pipeline runs that write all twelve stages: full run, single-season rerun and resume."""

import json
import logging
from collections.abc import Collection
from dataclasses import asdict, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopframe.plans.reporting import report_sample
from hoopframe.plans.workflow import GAME_STEPS, STAGES, TEAM_STEPS, Workflow
from hoopframe.session import run_concurrently
from hoopframe.settings import DEFAULT_SETTINGS, Settings
from hoopframe.sources import files
from hoopframe.sources.csv_files import OPTIONAL_COLUMNS, load_league
from hoopframe.sources.league import League
from hoopframe.sources.scratch import resolve_output_dir, scratch_scope
from hoopframe.sources.season_table import SeasonTable

log = logging.getLogger(__name__)

FEATURE_STAGE = "features_season"
CONCATENATED_TABLE = "features_concatenated"
COMPLETION_MARKER_DIR = "_complete"


class StagedRun:
    """A directory of stage outputs, partitioned as ``<stage>/season=<year>``.

    A season is complete only while its completion marker in ``_complete`` contains the settings
    it was built with. The marker is cleared before the first stage is written and populated after
    the last, so a partially written season is never treated as complete.
    """

    def __init__(
        self, spark: SparkSession, folder: str, file_format: str = "parquet"
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.file_format = file_format

    def table(self, stage: str) -> SeasonTable:
        """Return the output table for one of the ``STAGES``."""
        if stage not in STAGES:
            raise ValueError(f"Unknown stage {stage!r}; use one of {list(STAGES)}")
        return SeasonTable(self.spark, self.folder, stage, self.file_format)

    def read(self, stage: str, season: int | None = None) -> DataFrame:
        """Read a saved stage with its schema, optionally filtered to one season."""
        return self.table(stage).read(None if season is None else [season])

    def replace_stage(
        self, stage: str, df: DataFrame, seasons: Collection[int] | None
    ) -> DataFrame:
        """Overwrite a stage for the given seasons (all if None) and mark them incomplete."""
        self._clear_receipts(seasons)
        return self.table(stage).write_seasons(df, seasons)

    @scratch_scope()
    def save(self, league: League, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
        """Build and overwrite every stage for the selected seasons, and return their features."""
        seasons = _resolve_seasons(league, settings)
        flow = Workflow(league, settings, (*TEAM_STEPS, *GAME_STEPS), named_games=True)

        def write_stage(stage: str) -> None:
            self.table(stage).write_seasons(
                flow.named(STAGES[stage](flow)), settings.seasons
            )

        self._clear_receipts(settings.seasons)
        # Write each stage as soon as its upstream steps are materialized.
        run_concurrently(self.spark, write_stage, STAGES, at_once=len(STAGES))
        self._write_receipts(seasons, _serialize_stage_settings(settings))
        return self.table(FEATURE_STAGE).read(seasons)

    def rerun_season(
        self,
        league: League,
        season: int,
        cutoff_day: int,
        settings: Settings = DEFAULT_SETTINGS,
    ) -> DataFrame:
        """Rebuild one season up to a cutoff day, leaving other season partitions unchanged."""
        features = self.save(
            league, replace(settings, seasons=(season,), cutoff_day=cutoff_day)
        )
        report_sample(features, f"the features of {season}")
        return features

    def resume(
        self,
        league: League,
        settings: Settings = DEFAULT_SETTINGS,
        seasons_per_step: int = 4,
    ) -> DataFrame:
        """Build the incomplete seasons, then write and return the features for all seasons.

        Args:
            seasons_per_step: Number of seasons per batch. An interruption loses at most one batch.
        """
        seasons = _resolve_seasons(league, settings)
        pending = [
            season for season in seasons if not self.is_complete(season, settings)
        ]
        log.info("Building seasons %s of %s", pending, seasons)
        for start in range(0, len(pending), seasons_per_step):
            batch = tuple(pending[start : start + seasons_per_step])
            self.save(league, replace(settings, seasons=batch))
        if not seasons:
            self.save(league, settings)
        features = self.table(FEATURE_STAGE).read(seasons)
        return SeasonTable(
            self.spark, self.folder, CONCATENATED_TABLE, self.file_format
        ).write(features)

    def is_complete(self, season: int, settings: Settings = DEFAULT_SETTINGS) -> bool:
        """Return whether all stages of a season were saved with these settings."""
        return files.read_text(
            self.spark, self._receipt_path(season)
        ) == _serialize_stage_settings(settings)

    def row_counts(self) -> DataFrame:
        """Count saved rows by season and stage, omitting empty stages."""
        stage_dfs = [
            self.read(stage).selectExpr("season", f"'{stage}' AS stage")
            for stage in STAGES
        ]
        combined_df = reduce(DataFrame.unionByName, stage_dfs)
        return combined_df.groupBy("season", "stage").agg(F.count("*").alias("n_rows"))

    def _clear_receipts(self, seasons: Collection[int] | None) -> None:
        """Truncate the existing completion markers for the given seasons (all if None)."""
        file_names = files.list_file_names(
            self.spark, files.join(self.folder, COMPLETION_MARKER_DIR)
        )
        marker_seasons = {
            int(name.removesuffix(".json"))
            for name in file_names
            if name.endswith(".json")
        }
        self._write_receipts(
            marker_seasons if seasons is None else marker_seasons.intersection(seasons),
            "",
        )

    def _write_receipts(self, seasons: Collection[int], text: str) -> None:
        for season in seasons:
            files.write_text(self.spark, self._receipt_path(season), text)

    def _receipt_path(self, season: int) -> str:
        return files.join(self.folder, COMPLETION_MARKER_DIR, f"{season}.json")


def save_season_stages(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Save all twelve stages as CSV with team names for inspection, and return row counts."""
    run = StagedRun(spark, resolve_output_dir(spark, output_dir), "csv")
    run.save(League.read(spark, data_dir), settings)
    return run.row_counts()


@scratch_scope()
def rerun_from_files(
    spark: SparkSession,
    input_dir: str | None,
    output_dir: str,
    season: int,
    settings: Settings = DEFAULT_SETTINGS,
    stage_format: str = "csv",
) -> DataFrame:
    """Rebuild one season's stages from the five input CSV files, and return its features.

    The files are validated and loaded before anything is overwritten. Other seasons and the final
    dataset are left unchanged.
    """
    league = load_league(spark, input_dir, [season], OPTIONAL_COLUMNS)
    run = StagedRun(spark, output_dir, stage_format)
    return run.rerun_season(league, season, settings.cutoff_day, settings)


@scratch_scope()
def resume_from_files(
    spark: SparkSession,
    input_dir: str | None,
    output_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    stage_format: str = "csv",
) -> DataFrame:
    """Resume an interrupted run from the five input CSV files, and return all seasons' features."""
    league = load_league(spark, input_dir, settings.seasons, OPTIONAL_COLUMNS)
    return StagedRun(spark, output_dir, stage_format).resume(league, settings)


def _resolve_seasons(league: League, settings: Settings) -> list[int]:
    return league.seasons() if settings.seasons is None else sorted(settings.seasons)


def _serialize_stage_settings(settings: Settings) -> str:
    """Serialize the settings that affect a season's stage outputs as JSON."""
    stage_settings = asdict(settings)
    del stage_settings["seasons"], stage_settings["correlation_threshold"]
    return json.dumps(stage_settings, sort_keys=True)
