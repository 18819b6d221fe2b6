"""DuckDB reference query for the job in ``runs``."""

from hoopframe.plans.workflow_sql import WORKFLOW_CTES

STAGE_ROW_COUNTS = f"""{WORKFLOW_CTES}
SELECT season, stage, count(*) AS n_rows
FROM (
    SELECT season, unnest(['tourney_teams', 'seeds']) AS stage FROM seeds
    UNION ALL SELECT season, 'reg_season_filtered' FROM games WHERE day_num < 134
    UNION ALL SELECT season, unnest(['game_df_transformed', 'game_df_metrics',
                                     'game_df_opp_averages', 'game_df_differentials']) FROM sides
    UNION ALL SELECT season, unnest(['team_averages', 'adjusted_stats', 'win_percentages'])
              FROM averages
    UNION ALL SELECT season, 'elo_rank' FROM snapshot
    UNION ALL SELECT season, 'features_season' FROM wide
)
GROUP BY ALL
"""
