"""Jobs that each build one feature stage, write it partitioned by season and return the output."""

from pyspark.sql import DataFrame, SparkSession

from hoopframe.columns import TEAM_GAME
from hoopframe.plans.reporting import report_rows_per_season, report_invalid_seeds
from hoopframe.plans.runs import StagedRun
from hoopframe.plans.workflow import STAGES, Workflow
from hoopframe.settings import DEFAULT_SETTINGS, Settings
from hoopframe.sources.league import League
from hoopframe.sources.schemas import GAMES_SCHEMA
from hoopframe.sources.scratch import resolve_output_dir, scratch_scope


def tourney_field(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """List each season's tournament teams with their names."""
    saved_df = _save_stage(
        Workflow.read(spark, data_dir, settings), "tourney_teams", output_dir
    )
    report_rows_per_season(saved_df, "Tournament teams")
    return saved_df


def pre_tourney_games(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Filter to pre-tournament games, without deduplicating, and add both team names."""
    saved_df = _save_stage(
        Workflow.read(spark, data_dir, settings), "reg_season_filtered", output_dir
    )
    report_rows_per_season(saved_df, "Games kept")
    return saved_df.select(*GAMES_SCHEMA.names, "w_team_name", "l_team_name")


def team_games(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Unpivot each pre-tournament game into two rows, one for the winner and one for the loser."""
    flow = Workflow(League.read(spark, data_dir), settings, named_games=True)
    saved_df = _save_stage(flow, "game_df_transformed", output_dir)
    leading_columns = (*TEAM_GAME, "team_name", "opp_name")
    return saved_df.select(*leading_columns, *saved_df.drop(*leading_columns).columns)


def game_metrics(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute shooting rates, possessions, efficiency and pace for every team-game."""
    flow = Workflow.read(spark, data_dir, settings)
    return _save_stage(flow, "game_df_metrics", output_dir, named=False)


def season_averages(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Average each team's scores, box stats and metrics. Rates are means of per-game rates."""
    return _save_stage(
        Workflow.read(spark, data_dir, settings), "team_averages", output_dir
    )


def opponent_averages(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Join each team-game to the opponent's season averages, which include that game."""
    flow = Workflow.read(spark, data_dir, settings, stored=["averages"])
    return _save_stage(flow, "game_df_opp_averages", output_dir, named=False)


def game_differentials(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute each team-game's differentials against the opponent's season averages."""
    flow = Workflow.read(spark, data_dir, settings)
    return _save_stage(flow, "game_df_differentials", output_dir, named=False)


def adjusted_stats(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute opponent-adjusted stats by averaging each team's game differentials."""
    return _save_stage(
        Workflow.read(spark, data_dir, settings), "adjusted_stats", output_dir
    )


def win_percentages(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute each team's win rate overall, by venue, in recent games and against top teams."""
    return _save_stage(
        Workflow.read(spark, data_dir, settings), "win_percentages", output_dir
    )


def ranking_snapshot(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Select the configured system's ranks from the last ranking day before the tournament."""
    return _save_stage(Workflow.read(spark, data_dir, settings), "elo_rank", output_dir)


def seed_numbers(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Parse the seed number from each seed code, and report codes that cannot be parsed."""
    saved_df = _save_stage(
        Workflow.read(spark, data_dir, settings), "seeds", output_dir
    )
    report_invalid_seeds(saved_df)
    return saved_df


@scratch_scope()
def _save_stage(
    flow: Workflow, stage: str, output_dir: str | None, *, named: bool = True
) -> DataFrame:
    stage_df = STAGES[stage](flow)
    spark = stage_df.sparkSession
    run = StagedRun(spark, resolve_output_dir(spark, output_dir))
    return run.replace_stage(
        stage, flow.named(stage_df) if named else stage_df, flow.settings.seasons
    )
