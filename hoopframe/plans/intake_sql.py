"""DuckDB SQL reference queries for the jobs in ``intake``."""

from hoopframe.plans.workflow_sql import STATS, expand_template

_GAME_STAT_COLUMNS = [f"{side}_{stat}" for side in "wl" for stat in ("score", *STATS)]

RULE_COUNTS = f"""
WITH checked AS (
    SELECT table_name, season, list_distinct([
        CASE WHEN w_team_id = l_team_id THEN 'same_team' END,
        CASE WHEN w_score <= l_score THEN 'winner_not_ahead' END,
        CASE WHEN coalesce(w_loc, '') NOT IN ('H', 'A', 'N') THEN 'bad_venue' END,
        CASE WHEN {expand_template("{c} IS NULL", _GAME_STAT_COLUMNS, " OR ")} THEN 'missing_value' END,
        CASE WHEN {expand_template("{c} < 0", _GAME_STAT_COLUMNS, " OR ")} THEN 'negative_value' END,
        CASE WHEN {expand_template("{c}_fgm > {c}_fga OR {c}_fgm3 > {c}_fga3", "wl", " OR ")}
               OR {expand_template("{c}_ftm > {c}_fta", "wl", " OR ")} THEN 'made_over_attempted' END,
        CASE WHEN {expand_template("{c}_score <> 2 * {c}_fgm::BIGINT + {c}_fgm3 + {c}_ftm", "wl", " OR ")}
             THEN 'points_mismatch' END
    ]) AS broken
    FROM (SELECT 'games' AS table_name, * FROM games
          UNION ALL SELECT 'tourney_results', * FROM tourney_results)
)
SELECT *, count(*) AS n_rows
FROM (
    SELECT table_name, season,
           unnest(CASE WHEN len(broken) = 0 THEN ['clean'] ELSE broken END) AS rule_name
    FROM checked
)
GROUP BY ALL
"""


def _key_audit_sql(table: str, key: str, team_id_cols: list[str]) -> str:
    is_unknown_team = "{c} NOT IN (SELECT team_id FROM teams)"
    unknown_ids_sql = expand_template(
        f"SELECT {{c}} AS id FROM {table} WHERE {is_unknown_team}",
        team_id_cols,
        " UNION ALL ",
    )
    return f"""
    SELECT '{table}' AS table_name, count(*) AS n_rows, count(DISTINCT row({key})) AS n_keys,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS n_repeated_rows,
           (SELECT count(*) FROM (
                SELECT 1 FROM (SELECT DISTINCT * FROM {table}) GROUP BY {key} HAVING count(*) > 1
           )) AS n_conflicting_keys,
           count(*) FILTER ({expand_template(is_unknown_team, team_id_cols, " OR ")}) AS n_unknown_team_rows,
           (SELECT count(DISTINCT id) FROM ({unknown_ids_sql})) AS n_unknown_teams
    FROM {table}
    """


_GAME_KEY = (
    "season, day_num, least(w_team_id, l_team_id), greatest(w_team_id, l_team_id)"
)

INPUT_KEY_AUDIT = " UNION ALL ".join(
    [
        _key_audit_sql("games", _GAME_KEY, ["w_team_id", "l_team_id"]),
        _key_audit_sql("teams", "team_id", ["team_id"]),
        _key_audit_sql(
            "rankings", "season, ranking_day_num, system_name, team_id", ["team_id"]
        ),
        _key_audit_sql("tourney_results", _GAME_KEY, ["w_team_id", "l_team_id"]),
        _key_audit_sql("tourney_seeds", "season, team_id", ["team_id"]),
    ]
)

UPDATED_GAMES = f"""
SELECT *, NULL::BIGINT AS update_id
FROM games WHERE [{_GAME_KEY}] NOT IN (SELECT [{_GAME_KEY}] FROM game_updates)
UNION ALL BY NAME
SELECT * EXCLUDE (issued_at, is_void) FROM game_updates
QUALIFY NOT is_void
    AND row_number() OVER (PARTITION BY {_GAME_KEY} ORDER BY issued_at DESC, update_id DESC) = 1
"""

MERGED_GAMES = f"SELECT * EXCLUDE (update_id) FROM ({UPDATED_GAMES})"


def adjusted_scoring_sql(games_relation: str) -> str:
    """Build a query for each team-season's game count, win rate and mean adjusted point differentials."""
    return f"""
    WITH played AS (
        SELECT season, unnest([w_team_id, l_team_id]) AS team_id,
               unnest([l_team_id, w_team_id]) AS opp_id, unnest([1, 0]) AS win,
               unnest([w_score, l_score]) AS scored, unnest([l_score, w_score]) AS allowed
        FROM {games_relation} WHERE day_num < 134
    ),
    usual AS (
        SELECT season, team_id AS opp_id, avg(scored) AS scores, avg(allowed) AS allows
        FROM played GROUP BY season, team_id
    )
    SELECT season, team_id, count(*) AS n_games, avg(win) AS win_rate,
           avg(scored - allows) AS scored_diff, avg(scores - allowed) AS allowed_diff
    FROM played JOIN usual USING (season, opp_id) GROUP BY ALL
    """


OLD_AND_NEW_SCORING = f"""
SELECT season, team_id, coalesce(o.n_games, 0) AS old_games, coalesce(n.n_games, 0) AS new_games,
       o.scored_diff AS old_scored_diff, n.scored_diff AS new_scored_diff,
       o.allowed_diff AS old_allowed_diff, n.allowed_diff AS new_allowed_diff
FROM ({adjusted_scoring_sql("games")}) o
FULL JOIN ({adjusted_scoring_sql(f"({MERGED_GAMES})")}) n USING (season, team_id)
"""
