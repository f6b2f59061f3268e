SELECT player_gsis_id, season, week, CAST(COALESCE(yards, 0) AS INTEGER) AS yards,
       avg(COALESCE(yards, 0)) OVER (PARTITION BY player_gsis_id, season ORDER BY week
                                     ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling3_yards
FROM nextgen_stats WHERE stat_type = 'receiving'
