WITH t AS (
  SELECT season, player_gsis_id,
         CAST(sum(COALESCE(yards, 0)) AS BIGINT) AS yards,
         CAST(sum(COALESCE(receptions, 0)) AS BIGINT) AS receptions,
         CAST(sum(COALESCE(targets, 0)) AS BIGINT) AS targets
  FROM nextgen_stats WHERE stat_type = 'receiving' GROUP BY season, player_gsis_id
)
SELECT season, CAST(rank AS INTEGER) AS rank, player_gsis_id, yards, receptions, targets FROM (
  SELECT *, row_number() OVER (PARTITION BY season ORDER BY yards DESC, player_gsis_id) AS rank FROM t)
WHERE rank <= 10
