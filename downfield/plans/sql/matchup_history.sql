WITH cur AS (
  SELECT * FROM plays
  QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY feed_ts DESC) = 1
)
SELECT posteam, defteam, CAST(count(DISTINCT game_id) AS BIGINT) AS games,
       CAST(count(*) AS BIGINT) AS plays, avg(CASE WHEN play_type = 'pass' THEN 1.0 ELSE 0.0 END) AS pass_ratio,
       avg(CAST(yards_gained AS DOUBLE)) AS mean_yards, avg(CASE WHEN NOT isnan(epa) THEN epa END) AS mean_epa
FROM cur
WHERE play_type IN ('run', 'pass') AND posteam IS NOT NULL AND defteam IS NOT NULL
GROUP BY posteam, defteam
