WITH nulls AS (
  UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM plays)
  ON COLUMNS(*) INTO NAME column_name VALUE null_count
),
nans AS (
  UNPIVOT (
    SELECT sum(CASE WHEN isnan(COLUMNS(lambda c: c IN (
      'ep', 'epa', 'wp', 'vegas_wp', 'wpa', 'temp', 'wind', 'spread_line', 'total_line',
      'def_wp', 'home_wp', 'away_wp', 'vegas_home_wp', 'vegas_wpa', 'cp', 'cpoe', 'xpass',
      'pass_oe', 'air_epa', 'yac_epa', 'qb_epa'))) THEN 1 ELSE 0 END) FROM plays)
  ON COLUMNS(*) INTO NAME column_name VALUE nan_count
)
SELECT n.column_name, (SELECT CAST(count(*) AS BIGINT) FROM plays) AS row_count,
       CAST(n.null_count AS BIGINT) AS null_count, CAST(COALESCE(x.nan_count, 0) AS BIGINT) AS nan_count
FROM nulls n LEFT JOIN nans x ON x.column_name = n.column_name
