WITH cur AS (
  SELECT * FROM plays
  QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY feed_ts DESC) = 1
),
rows AS (SELECT *, play_type IN ('run', 'pass') AS rp FROM cur WHERE posteam IS NOT NULL)
SELECT game_id, posteam AS team,
       CAST(count(*) FILTER (WHERE rp) AS BIGINT) AS plays,
       CAST(COALESCE(sum(CASE WHEN play_type = 'run' THEN COALESCE(yards_gained, 0) END), 0) AS BIGINT) AS rush_yards,
       CAST(COALESCE(sum(CASE WHEN play_type = 'pass' THEN COALESCE(yards_gained, 0) END), 0) AS BIGINT) AS pass_yards,
       CAST(sum(touchdown) AS BIGINT) AS touchdowns,
       COALESCE(sum(CASE WHEN rp THEN COALESCE(CASE WHEN NOT isnan(epa) THEN epa END, 0.0) END), 0.0) AS epa_total,
       avg(CASE WHEN rp THEN CAST(success AS DOUBLE) END) AS success_rate
FROM rows GROUP BY game_id, posteam
