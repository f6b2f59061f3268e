WITH cur AS (
  SELECT * FROM plays
  QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY feed_ts DESC) = 1
)
SELECT down, CASE WHEN ydstogo <= 3 THEN '1-3' WHEN ydstogo <= 7 THEN '4-7' WHEN ydstogo IS NOT NULL THEN '8+' END AS distance_bucket, CASE WHEN yardline_100 <= 20 THEN '1-20' WHEN yardline_100 <= 50 THEN '21-50' WHEN yardline_100 <= 80 THEN '51-80' WHEN yardline_100 IS NOT NULL THEN '81+' END AS field_zone, CAST(count(*) AS BIGINT) AS plays,
       avg(CASE WHEN play_type = 'pass' THEN 1.0 ELSE 0.0 END) AS pass_ratio,
       avg(CAST(success AS DOUBLE)) AS success_rate,
       avg(CAST(yards_gained AS DOUBLE)) AS mean_yards,
       avg(CASE WHEN NOT isnan(epa) THEN epa END) AS mean_epa
FROM cur
WHERE play_type IN ('run', 'pass') AND down IS NOT NULL AND ydstogo IS NOT NULL
  AND yardline_100 IS NOT NULL
GROUP BY ALL
