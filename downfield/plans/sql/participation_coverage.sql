WITH cur AS (
  SELECT * FROM plays
  QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY feed_ts DESC) = 1
)
SELECT c.season, c.posteam, CAST(count(*) AS BIGINT) AS plays,
       CAST(count(p.play_id) AS BIGINT) AS covered,
       CAST(count(p.play_id) AS DOUBLE) / count(*) AS coverage
FROM cur c LEFT JOIN participation p ON p.nflverse_game_id = c.game_id AND p.play_id = c.play_id
WHERE c.posteam IS NOT NULL
  AND c.play_type IN ('run', 'pass', 'punt', 'field_goal', 'no_play', 'qb_kneel')
GROUP BY c.season, c.posteam
