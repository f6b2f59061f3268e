WITH cur AS (
  SELECT * FROM plays
  QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY feed_ts DESC) = 1
)
SELECT game_id, play_id, feed_ts, season, week, posteam, defteam, qtr, down, ydstogo, yardline_100,
       play_type, yards_gained, run_location, epa, wp, vegas_wp, "desc" FROM cur
