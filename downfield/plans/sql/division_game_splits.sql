WITH cur AS (
  SELECT * FROM plays
  QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY feed_ts DESC) = 1
)
SELECT c.posteam,
       CASE WHEN o.team_abbr IS NOT NULL AND d.team_abbr IS NOT NULL
            THEN CAST(o.team_division = d.team_division AS INTEGER) END AS in_division,
       CAST(count(*) AS BIGINT) AS plays, avg(CASE WHEN play_type = 'pass' THEN 1.0 ELSE 0.0 END) AS pass_ratio, avg(CASE WHEN NOT isnan(epa) THEN epa END) AS mean_epa
FROM cur c
LEFT JOIN teams o ON o.team_abbr = c.posteam
LEFT JOIN teams d ON d.team_abbr = c.defteam
WHERE c.play_type IN ('run', 'pass') AND c.posteam IS NOT NULL AND c.defteam IS NOT NULL
GROUP BY ALL
