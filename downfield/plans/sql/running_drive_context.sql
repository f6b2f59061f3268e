WITH cur AS (
  SELECT * FROM plays
  QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY feed_ts DESC) = 1
),
rows AS (
  SELECT *, play_type IN ('run', 'pass') AS rp FROM cur
  WHERE drive IS NOT NULL AND posteam IS NOT NULL
)
SELECT game_id, play_id, drive,
       CAST(COALESCE(sum(CASE WHEN rp THEN 1 ELSE 0 END) OVER before, 0) AS BIGINT) AS drive_play_count,
       CAST(COALESCE(sum(CASE WHEN rp THEN COALESCE(yards_gained, 0) ELSE 0 END) OVER before, 0) AS BIGINT) AS drive_net_yards,
       arg_min_null(yardline_100, CASE WHEN rp THEN play_id END) OVER upto AS drive_start_yardline,
       first_value(game_seconds_remaining) OVER upto - game_seconds_remaining AS drive_elapsed_seconds
FROM rows
WINDOW before AS (PARTITION BY game_id, drive ORDER BY play_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       upto AS (PARTITION BY game_id, drive ORDER BY play_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
