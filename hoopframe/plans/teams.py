"""Jobs that compute team profiles: form, playing style, schedule strength and standings."""

from pyspark.sql import DataFrame, SparkSession

from hoopframe.operators import form, games, schedule, strength
from hoopframe.plans.workflow import Workflow
from hoopframe.settings import DEFAULT_SETTINGS, Settings
from hoopframe.sources.league import League


def pregame_form(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each team's form before every game day, using only games from earlier days."""
    team_games = games.to_team_games(
        League.read(spark, data_dir, settings.seasons).games
    )
    metrics = games.with_efficiency(team_games, settings.free_throw_weight)
    return form.pregame_form(metrics, settings.recent_games)


def win_streaks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find each team's longest winning and losing streaks, and its season-ending streak."""
    return form.streaks(Workflow.read(spark, data_dir, settings).team_games)


def home_court_advantage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute home-court advantage in points, by team and season and overall."""
    league = League.read(spark, data_dir, settings.seasons)
    return form.home_court_advantage(games.to_team_games(league.games))


def four_factors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute shooting, turnover, rebound and free throw rates for each team and its opponents."""
    flow = Workflow.read(spark, data_dir, settings)
    return strength.compute_four_factors(flow.team_games, settings.free_throw_weight)


def efficiency_standings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank each season's teams by net points per possession, and flag tournament teams."""
    flow = Workflow.read(spark, data_dir, settings)
    return strength.compute_efficiency_standings(flow.metrics, flow.field)


def season_over_season_change(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each team's change in win rate and adjusted scoring from the previous season."""
    scoring = strength.adjusted_scoring(
        Workflow.read(spark, data_dir, settings).team_games
    )
    return strength.compute_season_over_season_change(
        scoring, ("win_rate", "scored_diff", "allowed_diff")
    )


def leave_out_adjusted_scoring(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute opponent-adjusted scoring, excluding the team's own games from the baselines."""
    return schedule.compute_leave_out_scoring(
        Workflow.read(spark, data_dir, settings).contests
    )


def strength_of_schedule(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute strength of schedule from the win rates of opponents and opponents' opponents."""
    return schedule.schedule_strength(Workflow.read(spark, data_dir, settings).contests)


def head_to_head_records(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the head-to-head record of each team pair that has played, including tournaments."""
    league = League.read(spark, data_dir, settings.seasons)
    return schedule.compute_head_to_head_records(league.games, league.tourney_results)
