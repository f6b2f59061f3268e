WITH cur AS (
  SELECT * FROM plays
  QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY feed_ts DESC) = 1
),
parts AS (
  SELECT passer_player_id AS player_id, game_id, season, game_date, 'pass' AS role, COALESCE(yards_gained, 0) AS y
  FROM cur WHERE play_type = 'pass'
  UNION ALL
  SELECT receiver_player_id, game_id, season, game_date, 'target', COALESCE(yards_gained, 0) FROM cur WHERE play_type = 'pass'
  UNION ALL
  SELECT rusher_player_id, game_id, season, game_date, 'rush', COALESCE(yards_gained, 0) FROM cur WHERE play_type = 'run'
),
games AS (SELECT DISTINCT player_id, game_id, season, game_date FROM parts WHERE player_id IS NOT NULL)
SELECT g.player_id, g.game_id, g.season, count(DISTINCT p.game_id) AS games,
       count(*) FILTER (p.role = 'pass') AS pass_plays,
       CAST(COALESCE(sum(p.y) FILTER (p.role = 'pass'), 0) AS BIGINT) AS pass_yards,
       count(*) FILTER (p.role = 'rush') AS rushes,
       CAST(COALESCE(sum(p.y) FILTER (p.role = 'rush'), 0) AS BIGINT) AS rush_yards,
       count(*) FILTER (p.role = 'target') AS targets,
       CAST(COALESCE(sum(p.y) FILTER (p.role = 'target'), 0) AS BIGINT) AS receiving_yards
FROM games g LEFT JOIN parts p
  ON p.player_id = g.player_id AND p.season = g.season AND (p.game_date, p.game_id) < (g.game_date, g.game_id)
GROUP BY g.player_id, g.game_id, g.season
