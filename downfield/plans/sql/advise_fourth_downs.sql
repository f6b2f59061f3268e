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
),
kicks AS (SELECT game_id, play_id, max(field_goal_result) AS kick FROM play_results GROUP BY ALL),
past AS (
  SELECT *, CASE WHEN play_type IN ('run', 'pass') THEN 'go' ELSE play_type END AS choice,
         CASE WHEN ydstogo <= 3 THEN '1-3' WHEN ydstogo <= 7 THEN '4-7' WHEN ydstogo IS NOT NULL THEN '8+' END AS bucket
  FROM points LEFT JOIN kicks USING (game_id, play_id)
  WHERE down = 4 AND yardline_100 IS NOT NULL
    AND (play_type IN ('punt', 'field_goal') OR (play_type IN ('run', 'pass') AND ydstogo IS NOT NULL))
),
cases AS (
  SELECT case_id, yardline_100, CASE WHEN ydstogo <= 3 THEN '1-3' WHEN ydstogo <= 7 THEN '4-7' WHEN ydstogo IS NOT NULL THEN '8+' END AS bucket
  FROM situations WHERE down = 4 AND ydstogo IS NOT NULL AND yardline_100 IS NOT NULL
),
options AS (
  SELECT case_id, choice, count(*) AS plays, avg(next_score_points) AS expected_points,
         CASE choice WHEN 'go' THEN avg(CASE WHEN yards_gained >= ydstogo THEN 1 ELSE 0 END)
                     WHEN 'field_goal' THEN avg(CASE WHEN kick = 'made' THEN 1 WHEN kick IS NOT NULL THEN 0 END)
         END AS success_rate
  FROM cases c JOIN past p ON abs(p.yardline_100 - c.yardline_100) <= 10
                          AND (p.choice <> 'go' OR p.bucket = c.bucket)
  GROUP BY case_id, choice
  HAVING count(*) >= 20
)
SELECT case_id, choice,
       CAST(row_number() OVER (PARTITION BY case_id ORDER BY expected_points DESC, choice) AS INTEGER) AS rank,
       plays, expected_points, success_rate
FROM options
