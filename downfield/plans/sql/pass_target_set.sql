WITH cur AS (
  SELECT * FROM plays
  QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY feed_ts DESC) = 1
)
SELECT game_id, play_id, down, ydstogo, yardline_100, goal_to_go, quarter_seconds_remaining,
       game_seconds_remaining, game_half, score_differential, wp, vegas_wp, ep,
       posteam_timeouts_remaining, defteam_timeouts_remaining, posteam, defteam, posteam_type,
       div_game, pass_length, pass_location
FROM cur WHERE play_type = 'pass' AND pass_length IS NOT NULL AND pass_location IS NOT NULL
