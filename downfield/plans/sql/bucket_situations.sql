WITH cur AS (
  SELECT * FROM plays
  QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY feed_ts DESC) = 1
)
SELECT game_id, play_id,
       CASE WHEN ydstogo <= 3 THEN '1-3' WHEN ydstogo <= 7 THEN '4-7' WHEN ydstogo IS NOT NULL THEN '8+' END AS distance_bucket,
       CASE WHEN yardline_100 <= 20 THEN '1-20' WHEN yardline_100 <= 50 THEN '21-50' WHEN yardline_100 <= 80 THEN '51-80' WHEN yardline_100 IS NOT NULL THEN '81+' END AS field_zone,
       CASE WHEN score_differential < 0 THEN 'trailing' WHEN score_differential = 0 THEN 'tied'
            WHEN score_differential > 0 THEN 'leading' END AS score_state,
       CASE WHEN half_seconds_remaining IS NULL THEN NULL
            WHEN half_seconds_remaining <= 120 THEN 1 ELSE 0 END AS two_minute
FROM cur WHERE play_type IN ('run', 'pass')
