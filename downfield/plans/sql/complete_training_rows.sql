SELECT game_id, play_id, down, ydstogo, yardline_100, goal_to_go, quarter_seconds_remaining,
       game_seconds_remaining, game_half, score_differential, wp, vegas_wp, ep,
       posteam_timeouts_remaining, defteam_timeouts_remaining, posteam, defteam, posteam_type,
       div_game, play_type
FROM plays
WHERE play_type IN ('run', 'pass')
  AND down IS NOT NULL AND ydstogo IS NOT NULL AND yardline_100 IS NOT NULL
  AND goal_to_go IS NOT NULL AND quarter_seconds_remaining IS NOT NULL
  AND game_seconds_remaining IS NOT NULL AND score_differential IS NOT NULL
  AND wp IS NOT NULL AND NOT isnan(wp) AND vegas_wp IS NOT NULL AND NOT isnan(vegas_wp)
  AND ep IS NOT NULL AND NOT isnan(ep)
  AND posteam_timeouts_remaining IS NOT NULL AND defteam_timeouts_remaining IS NOT NULL
  AND div_game IS NOT NULL
