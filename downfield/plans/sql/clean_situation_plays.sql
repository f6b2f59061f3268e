SELECT game_id, play_id, home_team, away_team, game_date, down, ydstogo,
       quarter_seconds_remaining, half_seconds_remaining, game_seconds_remaining, qtr,
       yardline_100, posteam_timeouts_remaining, score_differential, posteam, defteam
FROM plays
WHERE game_id IS NOT NULL AND play_id IS NOT NULL AND home_team IS NOT NULL
  AND away_team IS NOT NULL AND game_date IS NOT NULL AND down IS NOT NULL
  AND ydstogo IS NOT NULL AND quarter_seconds_remaining IS NOT NULL
  AND half_seconds_remaining IS NOT NULL AND game_seconds_remaining IS NOT NULL
  AND qtr IS NOT NULL AND yardline_100 IS NOT NULL AND posteam_timeouts_remaining IS NOT NULL
  AND score_differential IS NOT NULL AND posteam IS NOT NULL AND defteam IS NOT NULL
