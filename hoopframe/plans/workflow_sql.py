"""DuckDB reference implementation of the feature pipeline, using the default settings.

Nothing is imported from the Spark code, so a bug in either implementation shows up as a mismatch.
"""

from collections.abc import Iterable


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``{c}`` in the template and join the results with the separator."""
    return separator.join(template.format(c=name) for name in names)


STATS = "fgm fga fgm3 fga3 ftm fta or dr ast to stl blk pf".split()
SIDE_STAT_COLUMNS = [
    f"{side}_{stat}"
    for side in ("team", "opp")
    for stat in "fgm fga fg_pct fgm3 fga3 fg3_pct ftm fta ft_pct or dr ast to stl blk pf".split()
]
TEMPO_COLUMNS = (
    "team_poss opp_poss team_oe team_de team_efg_pct team_to_rate pace".split()
)
MEAN_COLUMNS = ["team_score", "opp_score", *SIDE_STAT_COLUMNS, *TEMPO_COLUMNS]
DIFF_COLUMNS = [
    f"{name}_diff" for name in ("points_scored", "points_allowed", *STATS, "oe", "de")
]
WIN_RATE_COLUMNS = [
    f"{split}win_rate"
    for split in ("", "home_", "away_", "neutral_", "last10_", "vs_top_")
]
FEATURE_COLUMNS = [
    "seed_number",
    *WIN_RATE_COLUMNS,
    "sel_rank",
    "team_score",
    "opp_score",
    *SIDE_STAT_COLUMNS,
    *DIFF_COLUMNS,
]


def _round_sql(feature: str) -> str:
    value_expr = (
        f"round({feature}, 10)"
        if feature.endswith(("_pct", "_diff"))
        else f"{feature}::DOUBLE"
    )
    scale = 1000 if feature.endswith(("_rate", "_pct", "oe_diff", "de_diff")) else 1
    return f"round_even({value_expr} * {scale}, 0) / {scale} AS {feature}"


WORKFLOW_CTES = f"""
WITH RECURSIVE
all_sides AS (
    SELECT season, day_num, w_team_id AS team_id, l_team_id AS opp_id, 1 AS win,
           w_loc AS team_loc, num_ot, w_score AS team_score, l_score AS opp_score,
           {expand_template("w_{c} AS team_{c}", STATS)}, {expand_template("l_{c} AS opp_{c}", STATS)}
    FROM games
    UNION ALL
    SELECT season, day_num, l_team_id, w_team_id, 0,
           CASE w_loc WHEN 'H' THEN 'A' WHEN 'A' THEN 'H' WHEN 'N' THEN 'N' END, num_ot,
           l_score, w_score, {expand_template("l_{c}", STATS)}, {expand_template("w_{c}", STATS)}
    FROM games
),
all_metrics AS (
    SELECT *,
           {expand_template('''{c}_fgm / nullif({c}_fga, 0) AS {c}_fg_pct,
                    {c}_fgm3 / nullif({c}_fga3, 0) AS {c}_fg3_pct,
                    {c}_ftm / nullif({c}_fta, 0) AS {c}_ft_pct,
                    {c}_fga::DOUBLE - {c}_or + {c}_to + 0.4::DOUBLE * {c}_fta AS {c}_poss''',
                 ["team", "opp"])},
           team_score / nullif(team_poss, 0) AS team_oe,
           opp_score / nullif(opp_poss, 0) AS team_de,
           (team_fgm + team_fgm3 / 2) / nullif(team_fga, 0) AS team_efg_pct,
           team_to / nullif(team_poss, 0) AS team_to_rate,
           (team_poss + opp_poss) / 2 AS pace
    FROM all_sides
),
sides AS (SELECT * FROM all_sides WHERE day_num < 134),
metrics AS (SELECT * FROM all_metrics WHERE day_num < 134),
contests AS (SELECT * FROM metrics WHERE team_id <> opp_id),
averages AS (SELECT season, team_id, {expand_template("avg({c}) AS {c}", MEAN_COLUMNS)} FROM metrics GROUP BY ALL),
gaps AS (
    SELECT g.season, g.day_num, g.team_id, g.opp_id, g.win,
           g.team_score - o.opp_score AS points_scored_diff,
           o.team_score - g.opp_score AS points_allowed_diff,
           {expand_template("g.team_{c} - o.opp_{c} AS {c}_diff", STATS)},
           g.team_oe - o.team_de AS oe_diff,
           o.team_oe - g.team_de AS de_diff
    FROM metrics g JOIN averages o ON o.season = g.season AND o.team_id = g.opp_id
),
adjusted AS (SELECT season, team_id, {expand_template("avg({c}) AS {c}", DIFF_COLUMNS)} FROM gaps GROUP BY ALL),
snapshot_days AS (
    SELECT season, max(ranking_day_num) AS ranking_day_num
    FROM rankings WHERE ranking_day_num < 134 GROUP BY season
),
snapshot AS (
    SELECT DISTINCT season, team_id, ranking_day_num, ordinal_rank::BIGINT AS sel_rank
    FROM rankings JOIN snapshot_days USING (season, ranking_day_num) WHERE system_name = 'SEL'
),
top_teams AS (
    SELECT *, row_number() OVER (PARTITION BY season ORDER BY sel_rank, team_id)::INT AS place
    FROM snapshot WHERE sel_rank IS NOT NULL QUALIFY place <= 100
),
flagged AS (
    SELECT s.*, t.place IS NOT NULL AS opp_is_top,
           row_number() OVER (
               PARTITION BY s.season, s.team_id
               ORDER BY day_num DESC, opp_id DESC, win DESC,
                        team_score DESC NULLS LAST, opp_score DESC NULLS LAST
           )::INT AS recency
    FROM sides s LEFT JOIN top_teams t ON t.season = s.season AND t.team_id = s.opp_id
),
win_rates AS (
    SELECT season, team_id, avg(win) AS win_rate,
           coalesce(avg(win) FILTER (team_loc = 'H'), 0) AS home_win_rate,
           coalesce(avg(win) FILTER (team_loc = 'A'), 0) AS away_win_rate,
           coalesce(avg(win) FILTER (team_loc = 'N'), 0) AS neutral_win_rate,
           avg(win) FILTER (recency <= 10) AS last10_win_rate,
           coalesce(avg(win) FILTER (opp_is_top), 0) AS vs_top_win_rate
    FROM flagged GROUP BY ALL
),
seeds AS (
    SELECT DISTINCT season, team_id, bracket_id, seed_code,
           try_cast(regexp_extract(seed_code, '[0-9]+') AS BIGINT) AS seed_number
    FROM tourney_seeds
),
entrants AS (
    SELECT s.*,
           (SELECT count(*) FROM tourney_results r
            WHERE r.season = s.season AND r.w_team_id = s.team_id) AS tourney_wins,
           s.season IN (SELECT season FROM tourney_results) AS has_results
    FROM seeds s
),
unrounded AS (
    SELECT season, team_id, team_name, {expand_template("{c}", FEATURE_COLUMNS)}, tourney_wins
    FROM entrants
    JOIN averages USING (season, team_id)
    JOIN adjusted USING (season, team_id)
    JOIN win_rates USING (season, team_id)
    LEFT JOIN snapshot USING (season, team_id)
    LEFT JOIN teams USING (team_id)
),
wide AS (
    SELECT season, team_id, team_name, {", ".join(map(_round_sql, FEATURE_COLUMNS))}, tourney_wins
    FROM unrounded
),
feature_names AS (
    SELECT unnest([{expand_template("'{c}'", FEATURE_COLUMNS)}]) AS feature,
           unnest(range(1, {len(FEATURE_COLUMNS) + 1}))::INT AS feature_no
),
cells AS (
    SELECT season, team_id, team_name, unnest([{expand_template("'{c}'", FEATURE_COLUMNS)}]) AS feature,
           unnest([{expand_template("{c}", FEATURE_COLUMNS)}]) AS feature_value, tourney_wins
    FROM wide
),
mean_filled AS (
    SELECT * FROM cells WHERE feature IN ('team_fg_pct', 'team_fg3_pct', 'team_ft_pct', 'sel_rank')
),
fills AS (
    SELECT feature, min(feature_value) + avg(feature_value - low) AS fill
    FROM (SELECT *, min(feature_value) OVER (PARTITION BY feature) AS low FROM mean_filled)
    GROUP BY feature
),
filled AS (
    SELECT cells.* REPLACE (coalesce(feature_value, fill, 0) AS feature_value)
    FROM cells LEFT JOIN fills USING (feature)
),
scales AS (
    SELECT feature, avg(feature_value) AS mean, stddev_pop(feature_value) AS deviation,
           count(DISTINCT feature_value) > 1 AS varies
    FROM filled GROUP BY feature
),
standardized AS (
    SELECT season, team_id, team_name, feature,
           CASE WHEN varies THEN (feature_value - mean) / deviation ELSE 0 END AS z_score,
           tourney_wins
    FROM filled JOIN scales USING (feature)
),
varying AS (
    SELECT * FROM filled JOIN scales USING (feature) JOIN feature_names USING (feature) WHERE varies
),
correlations AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b,
           a.feature_no AS a_no, b.feature_no AS b_no,
           corr(a.feature_value, b.feature_value) AS correlation
    FROM varying a JOIN varying b USING (season, team_id) GROUP BY ALL
),
strong_pairs AS (SELECT * FROM correlations WHERE a_no < b_no AND abs(correlation) > 0.9)
"""
