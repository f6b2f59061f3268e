SELECT game_id, play_id, feed_ts, season, week, posteam, defteam, qtr, down, ydstogo, yardline_100,
       play_type, yards_gained, run_location, epa, wp, vegas_wp, "desc" FROM plays
