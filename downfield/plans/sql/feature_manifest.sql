WITH rp AS (SELECT * FROM plays WHERE play_type IN ('run', 'pass')),
levels AS (
  SELECT DISTINCT 1 AS f, 'posteam' AS feature, posteam AS level FROM rp WHERE posteam IS NOT NULL
  UNION ALL SELECT DISTINCT 2, 'defteam', defteam FROM rp WHERE defteam IS NOT NULL
  UNION ALL SELECT DISTINCT 3, 'posteam_type', posteam_type FROM rp WHERE posteam_type IS NOT NULL
  UNION ALL SELECT DISTINCT 4, 'game_half', game_half FROM rp WHERE game_half IS NOT NULL
),
ranked AS (
  SELECT f, feature, level, row_number() OVER (PARTITION BY feature ORDER BY level) AS p
  FROM levels
),
numerics(position, name) AS (VALUES
  (1, 'down'), (2, 'ydstogo'), (3, 'yardline_100'), (4, 'goal_to_go'),
  (5, 'quarter_seconds_remaining'), (6, 'game_seconds_remaining'), (7, 'score_differential'),
  (8, 'wp'), (9, 'vegas_wp'), (10, 'ep'), (11, 'posteam_timeouts_remaining'),
  (12, 'defteam_timeouts_remaining'), (13, 'div_game'))
SELECT CAST(position AS INTEGER) AS position, name FROM numerics
UNION ALL
SELECT CAST(13 + row_number() OVER (ORDER BY f, p) AS INTEGER) AS position,
       feature || '_' || level AS name
FROM ranked WHERE p > 1
