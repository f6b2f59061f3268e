WITH rp AS (SELECT * FROM plays WHERE play_type IN ('run', 'pass')),
levels AS (
  SELECT DISTINCT 'posteam' AS feature, posteam AS level FROM rp WHERE posteam IS NOT NULL
  UNION ALL SELECT DISTINCT 'defteam', defteam FROM rp WHERE defteam IS NOT NULL
  UNION ALL SELECT DISTINCT 'posteam_type', posteam_type FROM rp WHERE posteam_type IS NOT NULL
  UNION ALL SELECT DISTINCT 'game_half', game_half FROM rp WHERE game_half IS NOT NULL
)
SELECT feature, level,
       CAST(row_number() OVER (PARTITION BY feature ORDER BY level) AS INTEGER) AS position
FROM levels
