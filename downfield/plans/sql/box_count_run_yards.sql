WITH cur AS (
  SELECT * FROM plays
  QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY feed_ts DESC) = 1
),
joined AS (
  SELECT c.*, p.offense_personnel, p.defense_personnel, p.defenders_in_box,
         p.defense_coverage_type, p.was_pressure, p.time_to_throw
  FROM cur c JOIN participation p ON p.nflverse_game_id = c.game_id AND p.play_id = c.play_id
)
SELECT defenders_in_box, CAST(count(*) AS BIGINT) AS plays, avg(CAST(yards_gained AS DOUBLE)) AS mean_yards,
       avg(CASE WHEN yards_gained <= 0 THEN 1.0 ELSE 0.0 END) AS stuff_rate
FROM joined WHERE play_type = 'run' AND yards_gained IS NOT NULL
GROUP BY defenders_in_box
