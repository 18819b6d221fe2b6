"""DuckDB reference queries for the jobs in ``teams``."""

from hoopframe.plans.intake_sql import adjusted_scoring_sql
from hoopframe.plans.workflow_sql import WORKFLOW_CTES, expand_template

PREGAME_FORM = f"""{WORKFLOW_CTES},
history AS (
    SELECT d.*, h.day_num AS played_on, win, team_score, opp_score, team_oe,
           row_number() OVER (
               PARTITION BY d.season, d.team_id, d.day_num
               ORDER BY h.day_num DESC, opp_id DESC, win DESC
           ) AS recency
    FROM (SELECT DISTINCT season, team_id, day_num FROM all_sides) d
    LEFT JOIN all_metrics h
        ON h.season = d.season AND h.team_id = d.team_id AND h.day_num < d.day_num
)
SELECT season, team_id, day_num, count(win) AS n_prior, avg(win) AS win_rate,
       avg(team_score) AS points_for, avg(opp_score) AS points_against, avg(team_oe) AS efficiency,
       avg(win) FILTER (recency <= 10) AS last10_win_rate, day_num - max(played_on) AS rest_days
FROM history GROUP BY season, team_id, day_num
"""

WIN_STREAKS = f"""{WORKFLOW_CTES},
numbered AS (
    SELECT season, team_id, win,
           row_number() OVER (PARTITION BY season, team_id ORDER BY day_num, opp_id, win) AS game_no
    FROM sides
),
runs AS (
    SELECT season, team_id, win, run, count(*) AS length, max(game_no) AS last_game
    FROM (
        SELECT *, game_no - row_number() OVER (
            PARTITION BY season, team_id, win ORDER BY game_no) AS run
        FROM numbered
    )
    GROUP BY ALL
)
SELECT season, team_id, sum(length)::BIGINT AS n_games, count(*) AS n_streaks,
       max(length * win) AS longest_win_streak, max(length * (1 - win)) AS longest_loss_streak,
       arg_max(length * (2 * win - 1), last_game) AS closing_streak
FROM runs GROUP BY ALL
"""

HOME_COURT_ADVANTAGE = f"""{WORKFLOW_CTES}
SELECT season, team_id, count(*) FILTER (team_loc = 'H') AS n_home,
       count(*) FILTER (team_loc = 'A') AS n_away,
       avg(win) FILTER (team_loc = 'H') AS home_win_rate,
       avg(team_score::BIGINT - opp_score) FILTER (team_loc = 'H') AS home_margin,
       avg(team_score::BIGINT - opp_score) FILTER (team_loc = 'A') AS away_margin,
       (home_margin - away_margin) / 2 AS advantage
FROM all_sides WHERE team_loc IN ('H', 'A') AND team_score IS NOT NULL AND opp_score IS NOT NULL
GROUP BY CUBE (season, team_id) HAVING count(*) > 0
"""


def _four_factors_sql(side: str, other_side: str) -> str:
    return f"""
    (sum({side}_fgm) + sum({side}_fgm3) / 2) / nullif(sum({side}_fga), 0) AS {side}_efg_pct,
    sum({side}_to) / nullif(sum({side}_poss), 0) AS {side}_to_rate,
    sum({side}_or) / nullif(sum({side}_or) + sum({other_side}_dr), 0) AS {side}_or_share,
    sum({side}_fta) / nullif(sum({side}_fga), 0) AS {side}_ft_rate
    """


_FACTOR_STATS = "fgm fga fgm3 fta or dr to".split()
FOUR_FACTORS = f"""{WORKFLOW_CTES}
SELECT season, team_id, count(*) AS n_games, {_four_factors_sql("team", "opp")}, {_four_factors_sql("opp", "team")}
FROM metrics WHERE {expand_template("team_{c} IS NOT NULL AND opp_{c} IS NOT NULL", _FACTOR_STATS, " AND ")}
GROUP BY ALL
"""

EFFICIENCY_STANDINGS = f"""{WORKFLOW_CTES}
SELECT season, team_id, team_oe - team_de AS net_efficiency,
       rank() OVER (PARTITION BY season ORDER BY net_efficiency DESC) AS standing,
       (rank() OVER (PARTITION BY season ORDER BY net_efficiency) - 1)
           / count(*) OVER (PARTITION BY season) AS share_below,
       seed_code IS NOT NULL AS in_field
FROM averages LEFT JOIN seeds USING (season, team_id) WHERE net_efficiency IS NOT NULL
"""

SEASON_OVER_SEASON_CHANGE = f"""
WITH scoring AS ({adjusted_scoring_sql("games")})
SELECT b.season, b.team_id,
       {expand_template("b.{c} - a.{c} AS {c}_change", ["win_rate", "scored_diff", "allowed_diff"])}
FROM scoring a JOIN scoring b ON b.team_id = a.team_id AND b.season = a.season + 1
"""

_OPPONENT_LEAVE_OUT_CTE = """
elsewhere AS (
    SELECT p.season, p.team_id, p.opp_id, avg(o.team_score) AS scores, avg(o.opp_score) AS allows,
           avg(o.win) AS wins
    FROM (SELECT DISTINCT season, team_id, opp_id FROM contests) p
    LEFT JOIN contests o ON o.season = p.season AND o.team_id = p.opp_id AND o.opp_id <> p.team_id
    GROUP BY ALL
)
"""

LEAVE_OUT_ADJUSTED_SCORING = f"""{WORKFLOW_CTES}, {_OPPONENT_LEAVE_OUT_CTE}
SELECT season, team_id, count(*) AS n_games, avg(team_score - allows) AS points_scored_diff,
       avg(scores - opp_score) AS points_allowed_diff
FROM contests JOIN elsewhere USING (season, team_id, opp_id) GROUP BY ALL
"""

STRENGTH_OF_SCHEDULE = f"""{WORKFLOW_CTES}, {_OPPONENT_LEAVE_OUT_CTE},
rates AS (
    SELECT season, team_id, avg(win) AS win_rate, avg(wins) AS opp_win_rate
    FROM contests JOIN elsewhere USING (season, team_id, opp_id) GROUP BY ALL
)
SELECT *, 0.25 * win_rate + 0.5 * opp_win_rate + 0.25 * opp_opp_win_rate AS rating_index
FROM (
    SELECT t.*, avg(o.opp_win_rate) AS opp_opp_win_rate
    FROM rates t
    JOIN contests g ON g.season = t.season AND g.team_id = t.team_id
    JOIN rates o ON o.season = g.season AND o.team_id = g.opp_id
    GROUP BY ALL
)
"""

HEAD_TO_HEAD_RECORDS = """
SELECT least(w_team_id, l_team_id) AS team_a, greatest(w_team_id, l_team_id) AS team_b,
       count(*) FILTER (w_team_id < l_team_id) AS a_wins,
       count(*) FILTER (w_team_id > l_team_id) AS b_wins,
       count(*) FILTER (in_tourney) AS n_tourney_games,
       avg((w_score::BIGINT - l_score) * if(w_team_id < l_team_id, 1, -1)) AS a_margin,
       min(season) AS first_season, max(season) AS last_season,
       last(w_team_id ORDER BY season, day_num, w_team_id) AS last_winner_id
FROM (SELECT *, false AS in_tourney FROM games UNION ALL SELECT *, true FROM tourney_results)
WHERE w_team_id <> l_team_id GROUP BY ALL
"""
