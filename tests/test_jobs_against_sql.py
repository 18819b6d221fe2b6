"""Tests that compare every job expressible in SQL with its reference query."""

import pytest

from hoopframe.plans import (
    charts,
    charts_sql,
    inspection,
    inspection_sql,
    intake,
    intake_sql,
    rankings,
    rankings_sql,
    runs,
    runs_sql,
    stages,
    stages_sql,
    teams,
    teams_sql,
    tournaments,
    tournaments_sql,
)
from tests.compare import assert_job_matches_sql

SQL_BY_JOB = {
    stages.tourney_field: stages_sql.TOURNEY_FIELD,
    stages.pre_tourney_games: stages_sql.PRE_TOURNEY_GAMES,
    stages.team_games: stages_sql.TEAM_GAMES,
    stages.game_metrics: stages_sql.GAME_METRICS,
    stages.season_averages: stages_sql.SEASON_AVERAGES,
    stages.opponent_averages: stages_sql.OPPONENT_AVERAGES,
    stages.game_differentials: stages_sql.GAME_DIFFERENTIALS,
    stages.adjusted_stats: stages_sql.ADJUSTED_STATS,
    stages.win_percentages: stages_sql.WIN_PERCENTAGES,
    stages.ranking_snapshot: stages_sql.RANKING_SNAPSHOT,
    stages.seed_numbers: stages_sql.SEED_NUMBERS,
    runs.save_season_stages: runs_sql.STAGE_ROW_COUNTS,
    inspection.latest_ranking_day: inspection_sql.LATEST_RANKING_DAY,
    inspection.top_ranked_teams: inspection_sql.TOP_RANKED_TEAMS,
    inspection.top_opponent_flag: inspection_sql.TOP_OPPONENT_FLAG,
    inspection.last_ten_games: inspection_sql.LAST_TEN_GAMES,
    inspection.tourney_wins: inspection_sql.TOURNEY_WINS,
    inspection.feature_join: inspection_sql.UNROUNDED_FEATURES,
    inspection.season_counts: inspection_sql.SEASON_COUNTS,
    inspection.stage_preview: inspection_sql.STAGE_PREVIEW,
    charts.game_histograms: charts_sql.GAME_HISTOGRAMS,
    charts.team_histograms: charts_sql.TEAM_HISTOGRAMS,
    charts.standardized_diff_histogram: charts_sql.STANDARDIZED_DIFF_HISTOGRAM,
    charts.win_rate_box_stats: charts_sql.WIN_RATE_BOX_STATS,
    charts.points_diff_by_tourney_wins: charts_sql.POINTS_DIFF_BY_TOURNEY_WINS,
    charts.score_vs_defence_density: charts_sql.SCORE_VS_DEFENCE_DENSITY,
    charts.feature_pair_density: charts_sql.FEATURE_PAIR_DENSITY,
    intake.validate_box_scores: intake_sql.RULE_COUNTS,
    intake.input_key_audit: intake_sql.INPUT_KEY_AUDIT,
    intake.merge_game_updates: intake_sql.MERGED_GAMES,
    intake.refresh_adjusted_stats: intake_sql.OLD_AND_NEW_SCORING,
    teams.pregame_form: teams_sql.PREGAME_FORM,
    teams.win_streaks: teams_sql.WIN_STREAKS,
    teams.home_court_advantage: teams_sql.HOME_COURT_ADVANTAGE,
    teams.four_factors: teams_sql.FOUR_FACTORS,
    teams.efficiency_standings: teams_sql.EFFICIENCY_STANDINGS,
    teams.season_over_season_change: teams_sql.SEASON_OVER_SEASON_CHANGE,
    teams.leave_out_adjusted_scoring: teams_sql.LEAVE_OUT_ADJUSTED_SCORING,
    teams.strength_of_schedule: teams_sql.STRENGTH_OF_SCHEDULE,
    teams.head_to_head_records: teams_sql.HEAD_TO_HEAD_RECORDS,
    rankings.ranking_coverage: rankings_sql.RANKING_COVERAGE,
    rankings.rank_at_game_time: rankings_sql.RANK_AT_GAME_TIME,
    rankings.rank_movement: rankings_sql.RANK_MOVEMENT,
    rankings.ranking_system_accuracy: rankings_sql.RANKING_SYSTEM_ACCURACY,
    rankings.consensus_ranking: rankings_sql.CONSENSUS_RANKING,
    rankings.ranking_system_agreement: rankings_sql.RANKING_SYSTEM_AGREEMENT,
    tournaments.bracket_matchup_features: tournaments_sql.BRACKET_MATCHUP_FEATURES,
    tournaments.common_opponents: tournaments_sql.COMMON_OPPONENTS,
    tournaments.seed_matchup_history: tournaments_sql.SEED_MATCHUP_HISTORY,
    tournaments.wins_above_seed: tournaments_sql.WINS_ABOVE_SEED,
}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, odd_dir, sample_dir, job):
    assert_job_matches_sql(spark, job, SQL_BY_JOB[job], [odd_dir, sample_dir])
