"""DuckDB SQL reference queries for the jobs in ``inspection``."""

from hoopframe.plans.workflow_sql import WORKFLOW_CTES

LATEST_RANKING_DAY = f"{WORKFLOW_CTES} SELECT * FROM snapshot_days"

TOP_RANKED_TEAMS = f"""{WORKFLOW_CTES}
SELECT season, place, team_id, team_name, sel_rank FROM top_teams LEFT JOIN teams USING (team_id)
"""

TOP_OPPONENT_FLAG = f"{WORKFLOW_CTES} SELECT season, day_num, team_id, opp_id, win, opp_is_top FROM flagged"

LAST_TEN_GAMES = f"""{WORKFLOW_CTES}
SELECT season, team_id, recency, day_num, opp_id, win, team_score, opp_score
FROM flagged WHERE recency <= 10
"""

TOURNEY_WINS = (
    f"{WORKFLOW_CTES} SELECT season, team_id, tourney_wins, has_results FROM entrants"
)

UNROUNDED_FEATURES = f"{WORKFLOW_CTES} SELECT * FROM unrounded"

SEASON_COUNTS = f"""{WORKFLOW_CTES}
SELECT season,
       (SELECT count(*) FROM seeds WHERE season = s.season) AS n_tourney_teams,
       (SELECT count(*) FROM games WHERE season = s.season AND day_num < 134) AS n_games,
       (SELECT count(*) FROM games WHERE season = s.season AND day_num >= 134) AS n_games_cut,
       (SELECT count(DISTINCT team_id) FROM sides WHERE season = s.season) AS n_teams
FROM (SELECT season FROM games UNION SELECT season FROM tourney_seeds) s
"""

STAGE_PREVIEW = f"""{WORKFLOW_CTES}
SELECT season,
       row_number() OVER (
           PARTITION BY season
           ORDER BY day_num, s.team_id, opp_id, win, team_score, opp_score, team_loc
       )::INT AS row_no,
       day_num, s.team_id, t.team_name, opp_id, o.team_name AS opp_name,
       team_score, opp_score, team_loc, win
FROM sides s LEFT JOIN teams t ON t.team_id = s.team_id LEFT JOIN teams o ON o.team_id = opp_id
QUALIFY row_no <= 5
"""
