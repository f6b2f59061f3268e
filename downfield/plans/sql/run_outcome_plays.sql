SELECT game_id, play_id, home_team, away_team, game_date, down, ydstogo,
       quarter_seconds_remaining, half_seconds_remaining, game_seconds_remaining, qtr,
       yardline_100, posteam_timeouts_remaining, score_differential, posteam, defteam,
       run_location, yards_gained, rush_touchdown, first_down_rush, shotgun, rush_attempt,
       run_gap, tackled_for_loss
FROM plays
