"""DuckDB reference queries for the jobs in ``stages``."""

from hoopframe.plans.workflow_sql import (
    DIFF_COLUMNS,
    MEAN_COLUMNS,
    STATS,
    WORKFLOW_CTES,
    TEMPO_COLUMNS,
    expand_template,
)

TOURNEY_FIELD = """
SELECT DISTINCT season, team_id, team_name FROM tourney_seeds LEFT JOIN teams USING (team_id)
"""

PRE_TOURNEY_GAMES = """
SELECT games.*, w.team_name AS w_team_name, l.team_name AS l_team_name
FROM games LEFT JOIN teams w ON w.team_id = w_team_id LEFT JOIN teams l ON l.team_id = l_team_id
WHERE day_num < 134
"""

TEAM_GAMES = f"""{WORKFLOW_CTES}
SELECT season, day_num, s.team_id, opp_id, win, t.team_name, o.team_name AS opp_name, team_loc,
       num_ot, team_score, opp_score, {expand_template("team_{c}", STATS)}, {expand_template("opp_{c}", STATS)}
FROM sides s LEFT JOIN teams t ON t.team_id = s.team_id LEFT JOIN teams o ON o.team_id = opp_id
"""

GAME_METRICS = f"""{WORKFLOW_CTES}
SELECT season, day_num, team_id, opp_id, win, team_fg_pct, team_fg3_pct, team_ft_pct,
       opp_fg_pct, opp_fg3_pct, opp_ft_pct, {expand_template("{c}", TEMPO_COLUMNS)}
FROM metrics
"""

SEASON_AVERAGES = f"""{WORKFLOW_CTES}
SELECT season, team_id, team_name, {expand_template("{c}", MEAN_COLUMNS)}
FROM averages LEFT JOIN teams USING (team_id)
"""

OPPONENT_AVERAGES = f"""{WORKFLOW_CTES}
SELECT g.season, day_num, g.team_id, opp_id, win, g.team_score, g.opp_score,
       {expand_template("o.{c} AS {c}_oppavg", MEAN_COLUMNS)}
FROM sides g JOIN averages o ON o.season = g.season AND o.team_id = g.opp_id
"""

GAME_DIFFERENTIALS = f"{WORKFLOW_CTES} SELECT * FROM gaps"

ADJUSTED_STATS = f"""{WORKFLOW_CTES}
SELECT season, team_id, team_name, {expand_template("{c}", DIFF_COLUMNS)} FROM adjusted LEFT JOIN teams USING (team_id)
"""

WIN_PERCENTAGES = f"""{WORKFLOW_CTES}
SELECT season, team_id, team_name, win_rates.* EXCLUDE (season, team_id)
FROM win_rates LEFT JOIN teams USING (team_id)
"""

RANKING_SNAPSHOT = f"""{WORKFLOW_CTES}
SELECT season, team_id, team_name, ranking_day_num, sel_rank
FROM snapshot LEFT JOIN teams USING (team_id)
"""

SEED_NUMBERS = f"""{WORKFLOW_CTES}
SELECT season, team_id, team_name, seed_code, seed_number FROM seeds LEFT JOIN teams USING (team_id)
"""
