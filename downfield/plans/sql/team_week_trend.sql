WITH cur AS (
  SELECT * FROM plays
  QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY feed_ts DESC) = 1
),
g AS (
  SELECT posteam, game_id, min(game_date) AS game_date, CAST(count(*) AS BIGINT) AS plays,
         avg(epa) AS epa_per_play
  FROM cur
  WHERE play_type IN ('run', 'pass') AND posteam IS NOT NULL AND epa IS NOT NULL AND NOT isnan(epa)
  GROUP BY posteam, game_id
)
SELECT posteam, game_id, game_date, plays, epa_per_play,
       avg(epa_per_play) OVER (PARTITION BY posteam ORDER BY game_date, game_id
                               ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling3_epa
FROM g
