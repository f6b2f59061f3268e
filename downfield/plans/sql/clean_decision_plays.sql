SELECT game_id, season_type, home_team, away_team, posteam, defteam, location, stadium, roof,
       surface, temp, wind, qtr, down, ydstogo, yardline_100, "time",
       quarter_seconds_remaining, game_seconds_remaining, score_differential, goal_to_go,
       posteam_timeouts_remaining, defteam_timeouts_remaining, play_type, rush_attempt,
       pass_attempt, field_goal_attempt, shotgun, no_huddle, qb_dropback, run_location, run_gap,
       pass_length, pass_location, air_yards, yards_after_catch, yards_gained, success, epa,
       touchdown
FROM plays
WHERE play_type IN ('run', 'pass', 'field_goal', 'punt')
  AND down IS NOT NULL AND ydstogo IS NOT NULL AND yardline_100 IS NOT NULL
