WITH cur AS (
  SELECT * FROM plays
  QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY feed_ts DESC) = 1
),
rows AS (SELECT *, CASE WHEN epa IS NULL OR isnan(epa) THEN 0.0 ELSE epa END AS e FROM cur)
SELECT game_id, play_id,
       COALESCE(sum(CASE WHEN play_type = 'run' AND posteam = home_team THEN e ELSE 0.0 END) OVER w, 0.0) AS home_rush_epa,
       COALESCE(sum(CASE WHEN play_type = 'pass' AND posteam = home_team THEN e ELSE 0.0 END) OVER w, 0.0) AS home_pass_epa,
       COALESCE(sum(CASE WHEN play_type = 'run' AND posteam = away_team THEN e ELSE 0.0 END) OVER w, 0.0) AS away_rush_epa,
       COALESCE(sum(CASE WHEN play_type = 'pass' AND posteam = away_team THEN e ELSE 0.0 END) OVER w, 0.0) AS away_pass_epa
FROM rows
WINDOW w AS (PARTITION BY game_id ORDER BY play_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
