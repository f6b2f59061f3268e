WITH cur AS (
  SELECT * FROM plays
  QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY feed_ts DESC) = 1
)
SELECT game_half,
       CASE WHEN score_differential < 0 THEN 'trailing' WHEN score_differential = 0 THEN 'tied'
            ELSE 'leading' END AS score_state,
       CAST(count(*) AS BIGINT) AS plays, avg(CASE WHEN play_type = 'pass' THEN 1.0 ELSE 0.0 END) AS pass_ratio,
       avg(CAST(yards_gained AS DOUBLE)) AS mean_yards
FROM cur
WHERE play_type IN ('run', 'pass') AND half_seconds_remaining <= 120
  AND score_differential IS NOT NULL AND game_half IN ('Half1', 'Half2')
GROUP BY ALL
