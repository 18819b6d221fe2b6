"""Readers for a league's five input tables."""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopframe.sources import files
from hoopframe.sources.schemas import ALL_TABLE_SCHEMAS


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory under ``data_dir``."""
    return files.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(ALL_TABLE_SCHEMAS[name]).parquet(
        get_table_path(data_dir, name)
    )


def filter_by_seasons(df: DataFrame, seasons: Collection[int] | None) -> DataFrame:
    """Filter to the given seasons. No-op if ``seasons`` is ``None`` or there is no season column."""
    if seasons is None or "season" not in df.columns:
        return df
    return df.filter(F.col("season").isin(list(seasons)))


def get_distinct_seasons(df: DataFrame) -> list[int]:
    """Return the distinct seasons in ascending order."""
    return sorted(row.season for row in df.select("season").distinct().collect())


class League:
    """Lazily loaded games, teams, rankings, seeds and tournament results.

    Args:
        open_table: Function that returns a table by name, such as ``{"games": ...}.__getitem__``.
    """

    def __init__(self, open_table: Callable[[str], DataFrame]) -> None:
        self.open_table = open_table

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, seasons: Collection[int] | None = None
    ) -> League:
        """Read a league from a directory of Parquet tables."""
        return cls(lambda name: read_table(spark, data_dir, name)).only(seasons)

    def only(self, seasons: Collection[int] | None) -> League:
        """Return a league with the season filter pushed down to each table scan."""
        return League(lambda name: filter_by_seasons(self.open_table(name), seasons))

    def seasons(self) -> list[int]:
        """Return the seasons that have games, rankings or tournament seeds."""
        seasons_df = self.games.select("season")
        for table in (self.rankings, self.tourney_seeds):
            seasons_df = seasons_df.union(table.select("season"))
        return get_distinct_seasons(seasons_df)

    @cached_property
    def games(self) -> DataFrame:
        """One row per reported regular-season game, with winner and loser columns."""
        return self.open_table("games")

    @cached_property
    def teams(self) -> DataFrame:
        """One row per team ID, with the team name."""
        return self.open_table("teams")

    @cached_property
    def rankings(self) -> DataFrame:
        """One row per team in each ranking published by a rating system."""
        return self.open_table("rankings")

    @cached_property
    def tourney_seeds(self) -> DataFrame:
        """One row per team entry in a season's tournament."""
        return self.open_table("tourney_seeds")

    @cached_property
    def tourney_results(self) -> DataFrame:
        """One row per tournament game, with the same schema as ``games``."""
        return self.open_table("tourney_results")
