"""The DAG of steps that transforms a league's input tables into its feature table."""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import cached_property, partial
from operator import call
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from hoopframe.columns import (
    AVERAGED_STATS,
    COMPARED_STATS,
    DIFFERENTIALS,
    FEATURE_TABLE,
    GAME_METRICS,
    SCORES,
    TEAM_GAME,
    TEAM_SEASON,
)
from hoopframe.operators import features, form, games, rankings, strength, tournament
from hoopframe.operators.joins import lookup_join, with_team_names
from hoopframe.session import run_concurrently
from hoopframe.settings import DEFAULT_SETTINGS, Settings
from hoopframe.sources import scratch
from hoopframe.sources.league import League

TEAM_STEPS = ("averages", "adjusted", "snapshot", "win_rates")
GAME_STEPS = ("games", "comparisons")

OPPONENT_AVERAGE_COLUMNS = tuple(f"{stat}_oppavg" for stat in AVERAGED_STATS)

materialize = partial(scratch.materialize, options=scratch.COMPACT_PARQUET_OPTIONS)


class _LockedCachedProperty(cached_property):
    """A thread-safe cached property that is computed once while concurrent readers block."""

    def __get__(
        self, instance: Workflow | None, owner: type | None = None
    ) -> DataFrame | _LockedCachedProperty:
        if instance is None:
            return self
        with instance._locks.setdefault(self.attrname, Lock()):
            return super().__get__(instance, owner)


class Workflow:
    """The feature pipeline. Each step is planned lazily on first access, for all seasons.

    Steps can be accessed concurrently; each thread blocks only on the steps it depends on.

    Args:
        stored: Steps from ``TEAM_STEPS`` and ``GAME_STEPS`` to materialize once and reuse
            downstream.
        field_only: Compute differentials and win rates only for tournament teams.
        named_games: Join both team names to each game once, for reuse by all game-level steps.
    """

    def __init__(
        self,
        league: League,
        settings: Settings = DEFAULT_SETTINGS,
        stored: Collection[str] = (),
        *,
        field_only: bool = False,
        named_games: bool = False,
    ) -> None:
        self.league = league.only(settings.seasons)
        self.settings = settings
        self._stored = stored
        self._field_only = field_only
        self._named_games = named_games
        self._locks: dict[str, Lock] = {}

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        data_dir: str,
        settings: Settings = DEFAULT_SETTINGS,
        stored: Collection[str] = (),
    ) -> Workflow:
        """Create a workflow from a directory of Parquet tables."""
        return cls(League.read(spark, data_dir), settings, stored)

    @classmethod
    def for_features(
        cls, spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
    ) -> Workflow:
        """Create a workflow from Parquet tables for jobs that need only the final features."""
        return cls(League.read(spark, data_dir), settings, TEAM_STEPS, field_only=True)

    @_LockedCachedProperty
    def games(self) -> DataFrame:
        """The pre-tournament games."""
        games_df = self._reported_games
        return self._keep(
            "games", self.named(games_df) if self._named_games else games_df
        )

    @_LockedCachedProperty
    def team_games(self) -> DataFrame:
        """The pre-tournament games, unpivoted to one row per team per game."""
        return games.to_team_games(self.games)

    @_LockedCachedProperty
    def contests(self) -> DataFrame:
        """The team-games, excluding rows where a team is its own opponent."""
        return games.to_team_games(games.drop_same_team_games(self.games))

    @_LockedCachedProperty
    def metrics(self) -> DataFrame:
        """The team-games with their shooting and efficiency metrics."""
        return games.with_metrics(self.team_games, self.settings.free_throw_weight)

    @_LockedCachedProperty
    def averages(self) -> DataFrame:
        """Each team's 41 season averages."""
        team_games = games.to_team_games(self._reported_games)
        metrics = games.with_metrics(team_games, self.settings.free_throw_weight)
        return self._keep("averages", strength.compute_season_means(metrics))

    @_LockedCachedProperty
    def matched_games(self) -> DataFrame:
        """The team-games joined to the opponent's season averages."""
        # A sort-merge join clusters rows by opponent, so the repeated averages compress well.
        averages = (
            self.averages.hint("merge")
            if "comparisons" in self._stored
            else self.averages
        )
        return strength.with_opponent_averages(
            self._of_wanted_teams(self.metrics), averages
        )

    @_LockedCachedProperty
    def differentials(self) -> DataFrame:
        """Each team-game's compared stats, opponent season averages and 17 differentials."""
        # Differentials compress poorly, so materialize only the columns they are derived from.
        inputs_df = self.per_game(
            self.matched_games, *COMPARED_STATS, *OPPONENT_AVERAGE_COLUMNS
        )
        return strength.with_differentials(self._keep("comparisons", inputs_df))

    @_LockedCachedProperty
    def comparisons(self) -> DataFrame:
        """Each team-game's scores, opponent season averages and differentials."""
        columns = (*SCORES, *OPPONENT_AVERAGE_COLUMNS, *DIFFERENTIALS)
        return self.per_game(self.differentials, *columns)

    @_LockedCachedProperty
    def adjusted(self) -> DataFrame:
        """Each team's opponent-adjusted stats: the season averages of its game differentials."""
        return self._keep(
            "adjusted", strength.compute_season_means(self.comparisons, DIFFERENTIALS)
        )

    @_LockedCachedProperty
    def snapshot(self) -> DataFrame:
        """Each team's rank in the configured system on the last pre-tournament ranking day."""
        rankings_df = self.league.rankings
        snapshot_days = dict(
            rankings.get_snapshot_days(rankings_df, self.settings.cutoff_day).collect()
        )
        return self._keep(
            "snapshot",
            rankings.get_ranks_on_days(
                rankings_df, snapshot_days, self.settings.ranking_system
            ),
        )

    @_LockedCachedProperty
    def top_teams(self) -> DataFrame:
        """The snapshot's top-ranked teams, materialized to give Spark an accurate size estimate."""
        return materialize(
            rankings.get_top_ranked_teams(self.snapshot, self.settings.top_teams)
        )

    @_LockedCachedProperty
    def win_rates(self) -> DataFrame:
        """Each team's six win rates."""
        team_games = self._of_wanted_teams(games.to_team_games(self._reported_games))
        rates = form.win_percentages(
            team_games, self.top_teams, self.settings.recent_games
        )
        return self._keep("win_rates", rates)

    @_LockedCachedProperty
    def field(self) -> DataFrame:
        """The tournament teams."""
        return tournament.field(self.league.tourney_seeds)

    @_LockedCachedProperty
    def seeds(self) -> DataFrame:
        """The tournament teams with their seeds."""
        return tournament.parse_seed_numbers(self.league.tourney_seeds)

    @_LockedCachedProperty
    def unrounded_features(self) -> DataFrame:
        """The 59 features for each tournament team with at least one game."""
        adjusted, win_rates = run_concurrently(
            self.team_games.sparkSession,
            call,
            [lambda: self.adjusted, lambda: self.win_rates],
        )
        return features.join_features(
            self.seeds, self.averages, adjusted, win_rates, self.snapshot
        )

    @_LockedCachedProperty
    def features(self) -> DataFrame:
        """The rounded features."""
        return features.round_features(self.unrounded_features)

    @_LockedCachedProperty
    def labelled_features(self) -> DataFrame:
        """The rounded features with each team's tournament wins."""
        return tournament.with_tourney_wins(self.features, self.league.tourney_results)

    @_LockedCachedProperty
    def played_features(self) -> DataFrame:
        """The labelled features, filtered to seasons with tournament results."""
        return tournament.filter_played_seasons(
            self.labelled_features, self.league.tourney_results
        )

    @_LockedCachedProperty
    def feature_table(self) -> DataFrame:
        """The 63-column feature table: season, team ID, team name, features and label."""
        return self.named(self.labelled_features).select(*FEATURE_TABLE)

    def named(self, df: DataFrame) -> DataFrame:
        """Add a team name column after each team ID column."""
        return with_team_names(df, self.league.teams)

    def per_game(self, team_games: DataFrame, *columns: str) -> DataFrame:
        """Select the team-game key columns, team names if enabled, and the given columns."""
        name_columns = ("team_name", "opp_name") if self._named_games else ()
        return team_games.select(*TEAM_GAME, *name_columns, *columns)

    @_LockedCachedProperty
    def _reported_games(self) -> DataFrame:
        """The games before the name join, which would spread each team's rows across partitions."""
        return games.filter_before_day(self.league.games, self.settings.cutoff_day)

    def _of_wanted_teams(self, df: DataFrame) -> DataFrame:
        return (
            lookup_join(df, self.field, TEAM_SEASON, "left_semi")
            if self._field_only
            else df
        )

    def _keep(self, step: str, df: DataFrame) -> DataFrame:
        return materialize(df) if step in self._stored else df


# The twelve stages a run writes, in order. Each returns its DataFrame before names are added.
STAGES: dict[str, Callable[[Workflow], DataFrame]] = {
    "tourney_teams": lambda flow: flow.field,
    "reg_season_filtered": lambda flow: flow.games,
    "game_df_transformed": lambda flow: flow.team_games,
    "game_df_metrics": lambda flow: flow.per_game(flow.metrics, *GAME_METRICS),
    "team_averages": lambda flow: flow.averages,
    "game_df_opp_averages": lambda flow: flow.per_game(
        flow.comparisons, *SCORES, *OPPONENT_AVERAGE_COLUMNS
    ),
    "game_df_differentials": lambda flow: flow.per_game(
        flow.comparisons, *DIFFERENTIALS
    ),
    "adjusted_stats": lambda flow: flow.adjusted,
    "win_percentages": lambda flow: flow.win_rates,
    "elo_rank": lambda flow: flow.snapshot,
    "seeds": lambda flow: flow.seeds,
    "features_season": lambda flow: flow.labelled_features,
}
