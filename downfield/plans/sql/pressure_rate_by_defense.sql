WITH cur AS (
  SELECT * FROM plays
  QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY feed_ts DESC) = 1
),
joined AS (
  SELECT c.*, p.offense_personnel, p.defense_personnel, p.defenders_in_box,
         p.defense_coverage_type, p.was_pressure, p.time_to_throw
  FROM cur c JOIN participation p ON p.nflverse_game_id = c.game_id AND p.play_id = c.play_id
)
SELECT defteam, season, CAST(count(*) AS BIGINT) AS dropbacks,
       avg(CASE WHEN was_pressure THEN 1.0 ELSE 0.0 END) AS pressure_rate,
       avg(time_to_throw) AS mean_time_to_throw
FROM joined WHERE play_type = 'pass' AND defteam IS NOT NULL AND was_pressure IS NOT NULL
GROUP BY defteam, season
