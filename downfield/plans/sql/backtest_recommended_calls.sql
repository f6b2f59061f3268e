WITH cur AS (
  SELECT *,
         CASE WHEN play_type = 'run' AND run_location IS NOT NULL
                THEN 'run_' || run_location || COALESCE('_' || run_gap, '')
              WHEN play_type = 'pass' AND pass_length IS NOT NULL AND pass_location IS NOT NULL
                THEN 'pass_' || pass_length || '_' || pass_location END AS call,
         CASE WHEN ydstogo <= 3 THEN '1-3' WHEN ydstogo <= 7 THEN '4-7' ELSE '8+' END AS dist,
         CASE WHEN yardline_100 <= 20 THEN '1-20' WHEN yardline_100 <= 50 THEN '21-50'
              WHEN yardline_100 <= 80 THEN '51-80' ELSE '81+' END AS zone
  FROM (SELECT * FROM plays
        QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY feed_ts DESC) = 1)
),
kept AS (
  SELECT season, down, dist, zone, call, yards_gained AS yards, game_id, play_id FROM cur
  WHERE call IS NOT NULL AND down IS NOT NULL AND ydstogo IS NOT NULL
    AND yardline_100 IS NOT NULL AND yards_gained IS NOT NULL
),
seasons AS (SELECT DISTINCT season FROM kept),
recommended AS (
  SELECT s.season, k.down, k.dist, k.zone, k.call
  FROM seasons s JOIN kept k ON k.season < s.season
  GROUP BY s.season, k.down, k.dist, k.zone, k.call HAVING count(*) >= 20
  QUALIFY row_number() OVER (PARTITION BY s.season, k.down, k.dist, k.zone
                             ORDER BY avg(k.yards) DESC, k.call) <= 3
),
judged AS (
  SELECT k.*, EXISTS (SELECT 1 FROM recommended r WHERE r.season = k.season AND r.down = k.down
                        AND r.dist = k.dist AND r.zone = k.zone AND r.call = k.call) AS followed
  FROM kept k
  WHERE EXISTS (SELECT 1 FROM recommended r WHERE r.season = k.season AND r.down = k.down
                  AND r.dist = k.dist AND r.zone = k.zone)
),
compared AS (
  SELECT *, avg(yards) FILTER (WHERE NOT followed) OVER (PARTITION BY season, down, dist, zone) AS others
  FROM judged
)
SELECT s.season, count(*) FILTER (WHERE followed) AS followed_plays,
       count(*) FILTER (WHERE NOT followed) AS other_plays,
       avg(yards) FILTER (WHERE followed) AS followed_yards,
       avg(yards) FILTER (WHERE NOT followed) AS other_yards,
       avg(yards - others) FILTER (WHERE followed) AS gain
FROM seasons s LEFT JOIN compared c USING (season)
WHERE s.season > (SELECT min(season) FROM seasons)
GROUP BY s.season
