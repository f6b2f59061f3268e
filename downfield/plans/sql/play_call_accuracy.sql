WITH rows AS (
  SELECT play_type, CASE WHEN ydstogo >= 7 THEN 'pass' ELSE 'run' END AS predicted
  FROM plays WHERE play_type IN ('run', 'pass') AND ydstogo IS NOT NULL
)
SELECT CAST(count(*) AS BIGINT) AS "rows",
       COALESCE(CAST(count(*) FILTER (WHERE play_type = predicted) AS DOUBLE) / NULLIF(count(*), 0), 0.0) AS accuracy
FROM rows
