"""DuckDB reference queries for the jobs in ``charts``."""

from hoopframe.plans.workflow_sql import WORKFLOW_CTES


def _bin_sql(column: str, group_keys: str, n_bins: str = "20") -> str:
    min_sql, max_sql = (
        f"{agg_func}({column}) OVER (PARTITION BY {group_keys})"
        for agg_func in ("min", "max")
    )
    bin_index = f"floor(({column}::DOUBLE - {min_sql}) * {n_bins} / ({max_sql}::DOUBLE - {min_sql}))"
    return f"CASE WHEN {min_sql} = {max_sql} THEN 0 ELSE least({bin_index}, {n_bins} - 1)::INT END"


def _histogram_sql(source_sql: str) -> str:
    return f"""
    WITH measured(season, measure, x) AS ({source_sql}),
    binned AS (
        SELECT *, CASE measure WHEN 'seed_number' THEN 16 ELSE 20 END AS n_bins,
               {_bin_sql("x", "season, measure", "n_bins")} AS bin_no
        FROM measured WHERE x IS NOT NULL
    ),
    bins AS (
        SELECT season, measure, min(x) AS low, (max(x) - min(x)) / n_bins AS width,
               unnest(range(CASE WHEN min(x) = max(x) THEN 1 ELSE n_bins END))::INT AS bin_no
        FROM binned GROUP BY season, measure, n_bins
    )
    SELECT season, measure, bin_no, low + width * bin_no AS bin_low,
           low + width * (bin_no + 1) AS bin_high, count(x) AS n
    FROM bins LEFT JOIN binned USING (season, measure, bin_no) GROUP BY ALL
    """


def _box_stats_sql(source_sql: str, group_keys: str) -> str:
    return f"""
    SELECT {group_keys}, count(*) AS n, q1, median, q3, min(x) FILTER (inside) AS whisker_low,
           max(x) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
    FROM (
        SELECT *, quantile_cont(x, 0.25) OVER box AS q1, quantile_cont(x, 0.5) OVER box AS median,
               quantile_cont(x, 0.75) OVER box AS q3, 1.5 * (q3 - q1) + 1e-9 AS reach,
               x BETWEEN q1 - reach AND q3 + reach AS inside
        FROM ({source_sql}) WHERE x IS NOT NULL WINDOW box AS (PARTITION BY {group_keys})
    )
    GROUP BY ALL
    """


_GAME_MEASURES = """
SELECT season, 'day_num', day_num::DOUBLE FROM games WHERE day_num < 134
UNION ALL SELECT season, 'team_score', team_score FROM sides
UNION ALL SELECT season, 'opp_score', opp_score FROM sides
UNION ALL SELECT season, 'team_de', team_de FROM metrics
UNION ALL SELECT season, 'points_scored_diff', points_scored_diff FROM gaps
"""
GAME_HISTOGRAMS = f"{WORKFLOW_CTES} SELECT * FROM ({_histogram_sql(_GAME_MEASURES)})"

_TEAM_MEASURES = """
SELECT season, 'team_score', team_score FROM averages
UNION ALL SELECT season, 'points_scored_diff', round(points_scored_diff, 10) FROM adjusted
UNION ALL SELECT season, 'sel_rank', sel_rank FROM snapshot
UNION ALL SELECT season, 'seed_number', seed_number FROM seeds
"""
TEAM_HISTOGRAMS = f"{WORKFLOW_CTES} SELECT * FROM ({_histogram_sql(_TEAM_MEASURES)})"

_SCORING_DIFFS = (
    "SELECT 0, feature, feature_value FROM filled WHERE feature = 'points_scored_diff'"
)
STANDARDIZED_DIFF_HISTOGRAM = f"""{WORKFLOW_CTES}
SELECT bin_no, CASE WHEN varies THEN (bin_low - mean) / deviation ELSE 0 END AS bin_low,
       CASE WHEN varies THEN (bin_high - mean) / deviation ELSE 0 END AS bin_high, n
FROM ({_histogram_sql(_SCORING_DIFFS)}) JOIN scales ON feature = measure
"""

_VENUE_RATES = """
UNPIVOT win_rates ON win_rate, home_win_rate, away_win_rate, neutral_win_rate
INTO NAME measure VALUE x
"""
WIN_RATE_BOX_STATS = WORKFLOW_CTES + _box_stats_sql(_VENUE_RATES, "season, measure")

POINTS_DIFF_BY_TOURNEY_WINS = WORKFLOW_CTES + _box_stats_sql(
    "SELECT season, tourney_wins, points_scored_diff AS x FROM wide",
    "season, tourney_wins",
)

SCORE_VS_DEFENCE_DENSITY = f"""{WORKFLOW_CTES},
points AS (
    SELECT g.season, g.team_score AS x, o.opp_score AS y
    FROM sides g JOIN averages o ON o.season = g.season AND o.team_id = g.opp_id
)
SELECT *, count(*) AS n
FROM (
    SELECT season, {_bin_sql("x", "season")} AS x_bin, {_bin_sql("y", "season")} AS y_bin
    FROM points WHERE x IS NOT NULL AND y IS NOT NULL
)
GROUP BY ALL
"""

FEATURE_PAIR_DENSITY = f"""{WORKFLOW_CTES},
axes AS (UNPIVOT wide ON points_scored_diff, sel_rank, tourney_wins INTO NAME name VALUE v),
points AS (
    SELECT season, a.name AS x_name, b.name AS y_name, a.v AS x, b.v AS y
    FROM axes a JOIN axes b USING (season, team_id) WHERE a.name <= b.name
)
SELECT *, count(*) AS n
FROM (
    SELECT season, x_name, y_name, {_bin_sql("x", "season, x_name, y_name")} AS x_bin,
           {_bin_sql("y", "season, x_name, y_name")} AS y_bin
    FROM points
)
GROUP BY ALL
"""
