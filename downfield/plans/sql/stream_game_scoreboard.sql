WITH cur AS (
  SELECT * FROM plays
  QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY feed_ts DESC) = 1
),
last AS (
  SELECT game_id, play_id AS last_play_id,
         CASE WHEN posteam = home_team THEN posteam_score ELSE defteam_score END AS home_score,
         CASE WHEN posteam = home_team THEN defteam_score ELSE posteam_score END AS away_score
  FROM cur
  WHERE posteam IS NOT NULL AND posteam_score IS NOT NULL AND defteam_score IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY play_id DESC) = 1
)
SELECT g.game_id, g.plays, l.last_play_id, l.home_score, l.away_score
FROM (SELECT game_id, CAST(count(DISTINCT play_id) AS BIGINT) AS plays FROM cur GROUP BY game_id) g
LEFT JOIN last l ON l.game_id = g.game_id
