WITH cur AS (
  SELECT * FROM plays
  QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY feed_ts DESC) = 1
)
SELECT game_id, play_id, down, ydstogo, yards_gained,
       CASE WHEN down IS NULL OR ydstogo IS NULL OR yards_gained IS NULL THEN NULL
            WHEN 10 * yards_gained >= (CASE WHEN down = 1 THEN 4 WHEN down = 2 THEN 6 ELSE 10 END) * ydstogo
              THEN 1 ELSE 0 END AS success_label
FROM cur WHERE play_type IN ('run', 'pass')
