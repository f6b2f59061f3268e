WITH cur AS (
  SELECT * FROM plays
  QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY feed_ts DESC) = 1
),
c AS (
  SELECT *,
         CASE WHEN play_type = 'run' AND run_location IS NOT NULL
                THEN 'run_' || run_location || COALESCE('_' || run_gap, '')
              WHEN play_type = 'pass' AND pass_length IS NOT NULL AND pass_location IS NOT NULL
                THEN 'pass_' || pass_length || '_' || pass_location END AS call,
         CASE WHEN down IS NULL OR ydstogo IS NULL OR yards_gained IS NULL THEN NULL
              WHEN 10 * yards_gained >= (CASE WHEN down = 1 THEN 4 WHEN down = 2 THEN 6 ELSE 10 END) * ydstogo
                THEN 1 ELSE 0 END AS success_label
  FROM cur
)
SELECT call, CAST(count(*) AS BIGINT) AS plays, avg(CAST(success_label AS DOUBLE)) AS success_rate,
       avg(CAST(yards_gained AS DOUBLE)) AS mean_yards, avg(CASE WHEN NOT isnan(epa) THEN epa END) AS mean_epa
FROM c WHERE call IS NOT NULL GROUP BY call
