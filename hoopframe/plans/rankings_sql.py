"""DuckDB SQL reference queries for the jobs in ``rankings``."""

_FINAL_RANKINGS_CTE = """
WITH ranked AS (
    SELECT DISTINCT * FROM rankings WHERE ranking_day_num < 134 AND ordinal_rank IS NOT NULL
),
lists AS (
    SELECT * FROM ranked
    QUALIFY ranking_day_num = max(ranking_day_num) OVER (PARTITION BY season, system_name)
)
"""

RANKING_COVERAGE = """
SELECT season, system_name, snapshot_day, max(ranking_day_num) AS last_day,
       count(DISTINCT ranking_day_num) AS n_days,
       count(DISTINCT team_id) FILTER (ranking_day_num = snapshot_day AND ordinal_rank IS NOT NULL)
           AS n_snapshot_teams
FROM (SELECT *, max(ranking_day_num) OVER (PARTITION BY season) AS snapshot_day
      FROM rankings WHERE ranking_day_num < 134)
GROUP BY season, system_name, snapshot_day
"""

RANK_AT_GAME_TIME = """
WITH ranks AS (
    SELECT DISTINCT * FROM rankings WHERE system_name = 'SEL' AND ordinal_rank IS NOT NULL
)
SELECT g.season, day_num, w_team_id, l_team_id,
       w.ordinal_rank AS w_rank, w.ranking_day_num AS w_rank_day,
       l.ordinal_rank AS l_rank, l.ranking_day_num AS l_rank_day
FROM games g
ASOF LEFT JOIN ranks w
    ON w.season = g.season AND w.team_id = w_team_id AND day_num >= w.ranking_day_num
ASOF LEFT JOIN ranks l
    ON l.season = g.season AND l.team_id = l_team_id AND day_num >= l.ranking_day_num
"""

RANK_MOVEMENT = f"""{_FINAL_RANKINGS_CTE}
SELECT season, system_name, team_id, count(*) AS n_lists,
       first(ordinal_rank ORDER BY ranking_day_num) AS first_rank,
       last(ordinal_rank ORDER BY ranking_day_num) AS last_rank, min(ordinal_rank) AS best_rank,
       max(rise) AS best_move, min(rise) AS worst_move,
       last(rise ORDER BY ranking_day_num) AS last_move
FROM (
    SELECT *, lag(ordinal_rank::BIGINT) OVER (
        PARTITION BY season, system_name, team_id ORDER BY ranking_day_num) - ordinal_rank AS rise
    FROM ranked
)
GROUP BY ALL
"""

RANKING_SYSTEM_ACCURACY = f"""{_FINAL_RANKINGS_CTE}
SELECT r.season, w.system_name, count(*) AS n_games,
       count(*) FILTER (w.ordinal_rank < l.ordinal_rank) AS n_correct,
       count(*) FILTER (w.ordinal_rank = l.ordinal_rank) AS n_tied,
       (n_correct + n_tied / 2) / n_games AS accuracy
FROM tourney_results r
JOIN lists w ON w.season = r.season AND w.team_id = w_team_id
JOIN lists l ON l.season = r.season AND l.team_id = l_team_id AND l.system_name = w.system_name
GROUP BY r.season, w.system_name
"""

CONSENSUS_RANKING = f"""{_FINAL_RANKINGS_CTE}
SELECT season, team_id, count(*) AS n_systems, avg(ordinal_rank) AS mean_rank,
       median(ordinal_rank::DOUBLE) AS median_rank, min(ordinal_rank) AS best_rank,
       max(ordinal_rank) AS worst_rank,
       rank() OVER (PARTITION BY season ORDER BY avg(ordinal_rank)) AS consensus_rank
FROM lists GROUP BY season, team_id
"""

RANKING_SYSTEM_AGREEMENT = f"""{_FINAL_RANKINGS_CTE}
SELECT season, a.system_name AS system_a, b.system_name AS system_b, count(*) AS n_teams,
       avg(abs(a.ordinal_rank::BIGINT - b.ordinal_rank)) AS mean_abs_gap,
       CASE WHEN min(a.ordinal_rank) < max(a.ordinal_rank)
             AND min(b.ordinal_rank) < max(b.ordinal_rank)
            THEN corr(a.ordinal_rank, b.ordinal_rank) END AS correlation
FROM lists a JOIN lists b USING (season, team_id) WHERE a.system_name < b.system_name GROUP BY ALL
"""
