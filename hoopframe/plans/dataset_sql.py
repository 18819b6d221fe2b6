"""DuckDB SQL reference queries for the jobs in ``dataset``."""

from hoopframe.plans.workflow_sql import WORKFLOW_CTES

SEASON_FEATURES = f"{WORKFLOW_CTES} SELECT * FROM cells"

FEATURES_FILLED = f"{WORKFLOW_CTES} SELECT * FROM filled"

FEATURES_STANDARDIZED = f"{WORKFLOW_CTES} SELECT * FROM standardized"

MODEL_MATRIX = f"""{WORKFLOW_CTES}
SELECT * FROM standardized WHERE feature NOT IN (SELECT feature_b FROM strong_pairs)
"""

FEATURE_NULL_REPORT = f"""{WORKFLOW_CTES},
nulls AS (
    SELECT feature, feature_no + 3 AS column_no, count(season) - count(feature_value) AS n
    FROM feature_names LEFT JOIN cells USING (feature) GROUP BY feature, feature_no
    UNION ALL VALUES ('season', 1, 0), ('team_id', 2, 0), ('tourney_wins', 63, 0)
    UNION ALL SELECT 'team_name', 3, count(*) - count(team_name) FROM wide
)
SELECT feature AS column_name, column_no, n AS nulls_before, fill AS fill_mean,
       CASE WHEN fill IS NULL THEN n ELSE 0 END AS nulls_after
FROM nulls LEFT JOIN fills USING (feature)
"""

NEW_SEASON_Z_SCORES = f"""{WORKFLOW_CTES},
past_fills AS (
    SELECT feature, avg(feature_value) AS fill
    FROM mean_filled WHERE season < (SELECT max(season) FROM wide) GROUP BY feature
),
refilled AS (
    SELECT cells.*, coalesce(feature_value, fill, 0) AS x,
           season = (SELECT max(season) FROM wide) AS is_new
    FROM cells LEFT JOIN past_fills USING (feature)
),
past_scales AS (
    SELECT feature, avg(x) AS mean,
           CASE WHEN max(x) - min(x) > 1e-12 THEN stddev_pop(x) ELSE 1 END AS deviation
    FROM refilled WHERE NOT is_new GROUP BY feature
)
SELECT season, team_id, team_name, feature, (x - mean) / deviation AS z_score, tourney_wins
FROM refilled JOIN past_scales USING (feature) WHERE is_new
"""

FEATURE_CORRELATIONS = f"""{WORKFLOW_CTES},
matrix_cells AS (
    SELECT feature AS feature_a, unnest((SELECT list(feature) FROM feature_names)) AS feature_b
    FROM feature_names
)
SELECT feature_a, feature_b, correlation
FROM matrix_cells LEFT JOIN correlations USING (feature_a, feature_b)
"""

HIGH_CORRELATION_PAIRS = (
    f"{WORKFLOW_CTES} SELECT feature_a, feature_b, correlation FROM strong_pairs"
)

PRUNING_DECISIONS = f"""{WORKFLOW_CTES}
SELECT feature, feature_no, count(feature_a) > 0 AS dropped, arg_min(feature_a, a_no) AS dropped_for
FROM feature_names LEFT JOIN strong_pairs ON feature_b = feature GROUP BY feature, feature_no
"""

FEATURE_LABEL_CORRELATION = f"""{WORKFLOW_CTES},
ranked AS (
    SELECT feature, feature_value AS x, tourney_wins AS y,
           rank() OVER (PARTITION BY feature ORDER BY x)
               + (count(*) OVER (PARTITION BY feature, x) - 1) / 2 AS x_rank,
           rank() OVER (PARTITION BY feature ORDER BY y)
               + (count(*) OVER (PARTITION BY feature, y) - 1) / 2 AS y_rank
    FROM cells WHERE feature_value IS NOT NULL AND season IN (SELECT season FROM tourney_results)
)
SELECT feature, count(x) AS n,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x_rank, y_rank) END AS spearman
FROM feature_names LEFT JOIN ranked USING (feature) GROUP BY feature
"""

FEATURE_DRIFT = f"""{WORKFLOW_CTES},
sets AS (
    SELECT later.season, feature, feature_value AS x, cells.season < later.season AS is_past
    FROM (SELECT DISTINCT season FROM wide WHERE season > (SELECT min(season) FROM wide)) later
    JOIN cells ON cells.season <= later.season
),
shares AS (
    SELECT *, count(x) FILTER (is_past) OVER so_far
                  / nullif(count(x) FILTER (is_past) OVER whole, 0)
              - count(x) FILTER (NOT is_past) OVER so_far
                  / nullif(count(x) FILTER (NOT is_past) OVER whole, 0) AS gap
    FROM sets
    WINDOW whole AS (PARTITION BY season, feature),
           so_far AS (PARTITION BY season, feature ORDER BY x)
)
SELECT season, feature, count(*) FILTER (NOT is_past) AS n_rows,
       count(*) FILTER (is_past) AS past_rows,
       avg((x IS NULL)::INT) FILTER (NOT is_past) AS null_share,
       avg((x IS NULL)::INT) FILTER (is_past) AS past_null_share,
       CASE WHEN count(DISTINCT x) FILTER (is_past) > 1
            THEN (avg(x) FILTER (NOT is_past) - avg(x) FILTER (is_past))
                 / stddev_pop(x) FILTER (is_past) END AS mean_shift,
       max(abs(gap)) AS distribution_gap
FROM shares GROUP BY season, feature
"""
