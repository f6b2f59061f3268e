WITH cur AS (
  SELECT * FROM plays
  QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY feed_ts DESC) = 1
),
scored AS (
  SELECT *,
         CASE WHEN posteam = home_team THEN posteam_score ELSE defteam_score END AS h,
         CASE WHEN posteam = away_team THEN posteam_score ELSE defteam_score END AS a
  FROM cur
  WHERE posteam IS NOT NULL AND posteam_score IS NOT NULL AND defteam_score IS NOT NULL
),
nxt AS (
  SELECT s.*,
         (SELECT t.h FROM scored t WHERE t.game_id = s.game_id
            AND t.game_half IS NOT DISTINCT FROM s.game_half AND t.play_id > s.play_id
            AND (t.h <> s.h OR t.a <> s.a) ORDER BY t.play_id LIMIT 1) AS nh,
         (SELECT t.a FROM scored t WHERE t.game_id = s.game_id
            AND t.game_half IS NOT DISTINCT FROM s.game_half AND t.play_id > s.play_id
            AND (t.h <> s.h OR t.a <> s.a) ORDER BY t.play_id LIMIT 1) AS na
  FROM scored s
),
points AS (
  SELECT *, CAST(COALESCE(CASE WHEN posteam = home_team THEN (nh - h) - (na - a)
                               ELSE (na - a) - (nh - h) END, 0) AS INTEGER) AS next_score_points
  FROM nxt
)
SELECT down, CASE WHEN ydstogo <= 3 THEN '1-3' WHEN ydstogo <= 7 THEN '4-7' WHEN ydstogo IS NOT NULL THEN '8+' END AS distance_bucket, CASE WHEN yardline_100 <= 20 THEN '1-20' WHEN yardline_100 <= 50 THEN '21-50' WHEN yardline_100 <= 80 THEN '51-80' WHEN yardline_100 IS NOT NULL THEN '81+' END AS field_zone,
       CAST(count(*) AS BIGINT) AS plays, avg(CAST(next_score_points AS DOUBLE)) AS expected_points
FROM points
WHERE play_type IN ('run', 'pass') AND down IS NOT NULL AND ydstogo IS NOT NULL
  AND yardline_100 IS NOT NULL
GROUP BY ALL
