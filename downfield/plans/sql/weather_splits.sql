WITH cur AS (
  SELECT * FROM plays
  QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY feed_ts DESC) = 1
)
SELECT roof,
       CASE WHEN temp IS NULL THEN 'unknown' WHEN temp < 40 THEN 'cold' WHEN temp < 80 THEN 'mild' ELSE 'hot' END AS temp_band,
       CASE WHEN wind IS NULL THEN 'unknown' WHEN wind < 10 THEN 'calm' WHEN wind < 20 THEN 'breezy' ELSE 'windy' END AS wind_band,
       CAST(count(*) AS BIGINT) AS plays, avg(CASE WHEN play_type = 'pass' THEN 1.0 ELSE 0.0 END) AS pass_ratio,
       avg(CAST(yards_gained AS DOUBLE)) AS mean_yards, avg(CASE WHEN NOT isnan(epa) THEN epa END) AS mean_epa
FROM cur WHERE play_type IN ('run', 'pass')
GROUP BY ALL
