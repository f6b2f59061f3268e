WITH rows AS (
  SELECT play_type, CASE WHEN ydstogo >= 7 THEN 'pass' ELSE 'run' END AS predicted
  FROM plays WHERE play_type IN ('run', 'pass') AND ydstogo IS NOT NULL
),
classes AS (SELECT play_type AS c FROM rows UNION SELECT predicted FROM rows),
per AS (
  SELECT c AS class,
         (SELECT count(*) FROM rows WHERE play_type = c AND predicted = c) AS tp,
         (SELECT count(*) FROM rows WHERE predicted = c) AS pred,
         (SELECT count(*) FROM rows WHERE play_type = c) AS support
  FROM classes
),
m AS (
  SELECT class, COALESCE(tp / NULLIF(pred, 0), 0.0) AS precision,
         COALESCE(tp / NULLIF(support, 0), 0.0) AS recall,
         COALESCE(2.0 * tp / NULLIF(pred + support, 0), 0.0) AS f1, CAST(support AS BIGINT) AS support, tp
  FROM per
)
SELECT class, precision, recall, f1, support FROM m
UNION ALL
SELECT 'accuracy', NULL, NULL, COALESCE(sum(tp) / NULLIF(sum(support), 0), 0.0), CAST(COALESCE(sum(support), 0) AS BIGINT) FROM m
UNION ALL
SELECT 'macro avg', COALESCE(avg(precision), 0.0), COALESCE(avg(recall), 0.0), COALESCE(avg(f1), 0.0), CAST(COALESCE(sum(support), 0) AS BIGINT) FROM m
UNION ALL
SELECT 'weighted avg', COALESCE(sum(precision * support) / NULLIF(sum(support), 0), 0.0),
       COALESCE(sum(recall * support) / NULLIF(sum(support), 0), 0.0),
       COALESCE(sum(f1 * support) / NULLIF(sum(support), 0), 0.0), CAST(COALESCE(sum(support), 0) AS BIGINT) FROM m
