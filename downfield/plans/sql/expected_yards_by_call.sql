WITH cur AS (
  SELECT * FROM plays
  QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY feed_ts DESC) = 1
),
rows AS (
  SELECT down, CASE WHEN ydstogo <= 3 THEN '1-3' WHEN ydstogo <= 7 THEN '4-7' ELSE '8+' END AS distance_bucket,
         CASE WHEN yardline_100 <= 20 THEN '1-20' WHEN yardline_100 <= 50 THEN '21-50' WHEN yardline_100 <= 80 THEN '51-80' ELSE '81+' END AS field_zone,
         CASE WHEN play_type = 'run' THEN 'run_' || run_location || COALESCE('_' || run_gap, '')
              WHEN play_type = 'pass' THEN 'pass_' || pass_length || '_' || pass_location END AS call,
         CAST(yards_gained AS DOUBLE) AS yards, CASE WHEN NOT isnan(epa) THEN epa END AS epa
  FROM cur WHERE down IS NOT NULL AND ydstogo IS NOT NULL AND yardline_100 IS NOT NULL AND yards_gained IS NOT NULL
),
long AS (
  SELECT 'yards' AS kind, down, distance_bucket, field_zone, call, yards AS v FROM rows WHERE call IS NOT NULL
  UNION ALL
  SELECT 'epa', down, distance_bucket, field_zone, call, epa FROM rows WHERE call IS NOT NULL AND epa IS NOT NULL
),
calls AS (SELECT kind, down, distance_bucket, field_zone, call, count(*) AS n, avg(v) AS m,
                 count(*) * var_pop(v) AS w FROM long GROUP BY ALL),
buckets AS (SELECT kind, down, distance_bucket, field_zone, sum(n) AS nn, count(*) AS c, sum(n * m) / sum(n) AS mm,
                   sum(w) AS w, sum(n * n) AS sq FROM calls GROUP BY ALL),
spread AS (SELECT b.kind, b.down, b.distance_bucket, b.field_zone, any_value(b.nn) AS nn, any_value(b.c) AS c,
                  any_value(b.mm) AS mm, any_value(b.w / nullif(nn - c, 0)) AS s,
                  any_value(nn - sq / nn) AS d, sum(n * (m - mm) ** 2) / nullif(any_value(c) - 1, 0) AS b
           FROM calls JOIN buckets b USING (kind, down, distance_bucket, field_zone) GROUP BY ALL),
valued AS (SELECT kind, down, distance_bucket, field_zone, call, n, m,
                  CASE WHEN c = 1 OR nn = c OR b <= s THEN mm
                       ELSE mm + (m - mm) * n * ((b - s) * (c - 1) / d) / (n * ((b - s) * (c - 1) / d) + s) END AS e
           FROM calls JOIN spread USING (kind, down, distance_bucket, field_zone)),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY kind, down, distance_bucket, field_zone
                                             ORDER BY e DESC, call) AS INTEGER) AS r FROM valued)
SELECT y.down, y.distance_bucket, y.field_zone, y.call, y.n AS plays, y.m AS mean_yards, y.e AS expected_yards,
       y.r AS yards_rank, e.e AS expected_epa, e.r AS epa_rank
FROM (FROM ranked WHERE kind = 'yards') y
LEFT JOIN (FROM ranked WHERE kind = 'epa') e USING (down, distance_bucket, field_zone, call)
