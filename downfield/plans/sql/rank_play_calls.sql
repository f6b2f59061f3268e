WITH cur AS (
  SELECT * FROM plays
  QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY feed_ts DESC) = 1
),
ranked AS (
  SELECT down, distance_bucket, field_zone, call, plays, mean_yards, mean_epa,
         CAST(row_number() OVER (PARTITION BY down, distance_bucket, field_zone
                                 ORDER BY mean_yards DESC, call ASC) AS INTEGER) AS rank
  FROM (
    SELECT down, CASE WHEN ydstogo <= 3 THEN '1-3' WHEN ydstogo <= 7 THEN '4-7' WHEN ydstogo IS NOT NULL THEN '8+' END AS distance_bucket, CASE WHEN yardline_100 <= 20 THEN '1-20' WHEN yardline_100 <= 50 THEN '21-50' WHEN yardline_100 <= 80 THEN '51-80' WHEN yardline_100 IS NOT NULL THEN '81+' END AS field_zone, call,
           CAST(count(*) AS BIGINT) AS plays, avg(CAST(yards_gained AS DOUBLE)) AS mean_yards,
           avg(CASE WHEN NOT isnan(epa) THEN epa END) AS mean_epa
    FROM (
      SELECT *, CASE WHEN play_type = 'run' AND run_location IS NOT NULL
                       THEN 'run_' || run_location || COALESCE('_' || run_gap, '')
                     WHEN play_type = 'pass' AND pass_length IS NOT NULL AND pass_location IS NOT NULL
                       THEN 'pass_' || pass_length || '_' || pass_location END AS call
      FROM cur)
    WHERE call IS NOT NULL AND down IS NOT NULL AND ydstogo IS NOT NULL
      AND yardline_100 IS NOT NULL AND yards_gained IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 20)
  QUALIFY rank <= 3
)
SELECT down, distance_bucket, field_zone, rank, call, plays, mean_yards, mean_epa FROM ranked
