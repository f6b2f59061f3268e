SELECT season, stat_type, CAST(count(*) AS BIGINT) AS "rows",
       CAST(count(DISTINCT player_gsis_id) AS BIGINT) AS players
FROM nextgen_stats WHERE stat_type = 'receiving' AND season IN (2020) GROUP BY season, stat_type
