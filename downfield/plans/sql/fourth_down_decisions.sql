WITH cur AS (
  SELECT * FROM plays
  QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY feed_ts DESC) = 1
)
SELECT CASE WHEN ydstogo <= 3 THEN '1-3' WHEN ydstogo <= 7 THEN '4-7' WHEN ydstogo IS NOT NULL THEN '8+' END AS distance_bucket, CASE WHEN yardline_100 <= 20 THEN '1-20' WHEN yardline_100 <= 50 THEN '21-50' WHEN yardline_100 <= 80 THEN '51-80' WHEN yardline_100 IS NOT NULL THEN '81+' END AS field_zone, CAST(count(*) AS BIGINT) AS plays,
       avg(CASE WHEN play_type IN ('run', 'pass') THEN 1.0 ELSE 0.0 END) AS go_rate,
       avg(CASE WHEN play_type = 'punt' THEN 1.0 ELSE 0.0 END) AS punt_rate,
       avg(CASE WHEN play_type = 'field_goal' THEN 1.0 ELSE 0.0 END) AS fg_rate,
       avg(CASE WHEN play_type IN ('run', 'pass') THEN
             CASE WHEN yards_gained >= ydstogo THEN 1.0 ELSE 0.0 END END) AS go_conversion_rate
FROM cur
WHERE down = 4 AND ydstogo IS NOT NULL AND yardline_100 IS NOT NULL
  AND play_type IN ('run', 'pass', 'punt', 'field_goal')
GROUP BY ALL
