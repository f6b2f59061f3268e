WITH rp AS (SELECT * FROM plays WHERE play_type IN ('run', 'pass')),
levels AS (
  SELECT DISTINCT 'posteam' AS feature, posteam AS level FROM rp WHERE posteam IS NOT NULL
  UNION ALL SELECT DISTINCT 'defteam', defteam FROM rp WHERE defteam IS NOT NULL
  UNION ALL SELECT DISTINCT 'posteam_type', posteam_type FROM rp WHERE posteam_type IS NOT NULL
  UNION ALL SELECT DISTINCT 'game_half', game_half FROM rp WHERE game_half IS NOT NULL
),
kept AS (
  SELECT feature, level FROM (
    SELECT feature, level, row_number() OVER (PARTITION BY feature ORDER BY level) AS p
    FROM levels) WHERE p > 1
),
numeric_values AS (
  SELECT case_id,
         unnest(['down',
                 'ydstogo',
                 'yardline_100',
                 'goal_to_go',
                 'quarter_seconds_remaining',
                 'game_seconds_remaining',
                 'score_differential',
                 'wp',
                 'vegas_wp',
                 'ep',
                 'posteam_timeouts_remaining',
                 'defteam_timeouts_remaining',
                 'div_game']) AS name,
         unnest([CAST(down AS DOUBLE),
                 CAST(ydstogo AS DOUBLE),
                 CAST(yardline_100 AS DOUBLE),
                 CAST(goal_to_go AS DOUBLE),
                 CAST(quarter_seconds_remaining AS DOUBLE),
                 CAST(game_seconds_remaining AS DOUBLE),
                 CAST(score_differential AS DOUBLE),
                 CAST(wp AS DOUBLE),
                 CAST(vegas_wp AS DOUBLE),
                 CAST(ep AS DOUBLE),
                 CAST(posteam_timeouts_remaining AS DOUBLE),
                 CAST(defteam_timeouts_remaining AS DOUBLE),
                 CAST(div_game AS DOUBLE)]) AS value
  FROM situations
)
SELECT case_id, name, value FROM numeric_values
UNION ALL
SELECT s.case_id, k.feature || '_' || k.level AS name,
       CASE WHEN (k.feature = 'posteam' AND s.posteam = k.level)
              OR (k.feature = 'defteam' AND s.defteam = k.level)
              OR (k.feature = 'posteam_type' AND s.posteam_type = k.level)
              OR (k.feature = 'game_half' AND s.game_half = k.level)
            THEN 1.0 ELSE 0.0 END AS value
FROM situations s, kept k
