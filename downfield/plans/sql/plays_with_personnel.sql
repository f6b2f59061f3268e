WITH cur AS (
  SELECT * FROM plays
  QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY feed_ts DESC) = 1
)
SELECT c.game_id, c.play_id, c.play_type, c.posteam, p.offense_personnel, p.defense_personnel,
       p.defenders_in_box, p.defense_coverage_type
FROM cur c LEFT JOIN participation p
  ON p.nflverse_game_id = c.game_id AND p.play_id = c.play_id
