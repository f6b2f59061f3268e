WITH cur AS (
  SELECT * FROM plays
  QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY feed_ts DESC) = 1
),
rows AS (SELECT *, play_type IN ('run', 'pass') AS rp FROM cur
         WHERE drive IS NOT NULL AND posteam IS NOT NULL)
SELECT game_id, drive, arg_min(posteam, play_id) AS posteam,
       CAST(count(*) FILTER (WHERE rp) AS BIGINT) AS plays,
       arg_min_null(yardline_100, CASE WHEN rp THEN play_id END) AS start_yardline,
       CAST(COALESCE(sum(CASE WHEN rp THEN COALESCE(yards_gained, 0) END), 0) AS BIGINT) AS yards,
       max(game_seconds_remaining) - min(game_seconds_remaining) AS seconds_used,
       CAST(COALESCE(max(CASE WHEN touchdown = 1 THEN 1 ELSE 0 END), 0) AS INTEGER) AS touchdown
FROM rows GROUP BY game_id, drive
