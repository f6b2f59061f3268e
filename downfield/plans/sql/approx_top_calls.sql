WITH cur AS (
  SELECT * FROM plays
  QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY feed_ts DESC) = 1
),
c AS (
  SELECT CASE WHEN play_type = 'run' AND run_location IS NOT NULL
                THEN 'run_' || run_location || COALESCE('_' || run_gap, '')
              WHEN play_type = 'pass' AND pass_length IS NOT NULL AND pass_location IS NOT NULL
                THEN 'pass_' || pass_length || '_' || pass_location END AS call
  FROM cur
)
SELECT call, CAST(count(*) AS DOUBLE) AS approx_plays FROM c WHERE call IS NOT NULL
GROUP BY call ORDER BY approx_plays DESC, call LIMIT 10
