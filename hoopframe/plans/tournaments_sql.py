"""DuckDB reference queries for the jobs in ``tournaments``."""

from hoopframe.plans.workflow_sql import FEATURE_COLUMNS, WORKFLOW_CTES, expand_template

BRACKET_MATCHUP_FEATURES = f"""{WORKFLOW_CTES},
placed AS (SELECT wide.*, bracket_id FROM wide JOIN seeds USING (season, team_id))
SELECT season, bracket_id, a.team_id AS team_a, b.team_id AS team_b,
       [{expand_template("a.{c} - b.{c}", FEATURE_COLUMNS)}] AS feature_gaps,
       (SELECT count(*) FROM tourney_results r
        WHERE r.season = a.season AND w_team_id = a.team_id AND l_team_id = b.team_id) AS a_wins,
       (SELECT count(*) FROM tourney_results r
        WHERE r.season = a.season AND w_team_id = b.team_id AND l_team_id = a.team_id) AS b_wins
FROM placed a JOIN placed b USING (season, bracket_id) WHERE a.team_id < b.team_id
"""

COMMON_OPPONENTS = f"""{WORKFLOW_CTES},
matchups AS (SELECT DISTINCT season, w_team_id, l_team_id FROM tourney_results),
shared AS (
    SELECT m.*, opp_id FROM matchups m JOIN contests USING (season) WHERE team_id = w_team_id
    INTERSECT
    SELECT m.*, opp_id FROM matchups m JOIN contests USING (season) WHERE team_id = l_team_id
),
played AS (
    SELECT * FROM shared JOIN contests USING (season, opp_id)
    WHERE team_id IN (w_team_id, l_team_id)
)
SELECT season, w_team_id, l_team_id, count(DISTINCT opp_id) AS n_common,
       {expand_template('''avg(win) FILTER (team_id = {c}_team_id) AS {c}_win_rate,
                avg(team_score::BIGINT - opp_score) FILTER (team_id = {c}_team_id) AS {c}_margin''',
             "wl")}
FROM matchups LEFT JOIN played USING (season, w_team_id, l_team_id) GROUP BY ALL
"""

SEED_MATCHUP_HISTORY = f"""{WORKFLOW_CTES}
SELECT least(w.seed_number, l.seed_number) AS better_seed,
       greatest(w.seed_number, l.seed_number) AS worse_seed, count(*) AS n_games,
       count(*) FILTER (w.seed_number > l.seed_number) AS n_upsets,
       n_upsets / n_games AS upset_rate,
       avg((w_score::BIGINT - l_score) * if(w.seed_number < l.seed_number, 1, -1)) AS mean_margin
FROM tourney_results r
JOIN seeds w ON w.season = r.season AND w.team_id = w_team_id
JOIN seeds l ON l.season = r.season AND l.team_id = l_team_id
WHERE w.seed_number <> l.seed_number GROUP BY better_seed, worse_seed
"""

WINS_ABOVE_SEED = f"""{WORKFLOW_CTES}
SELECT team_id, team_name, count(*) AS n_entries, sum(tourney_wins)::BIGINT AS total_wins,
       sum(par) AS expected_wins, sum(tourney_wins - par) AS wins_above
FROM (
    SELECT *, avg(tourney_wins) OVER (PARTITION BY seed_number) AS par
    FROM entrants WHERE has_results AND seed_number IS NOT NULL
)
LEFT JOIN teams USING (team_id) GROUP BY ALL
"""
