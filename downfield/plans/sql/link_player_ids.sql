WITH pairs AS (
  SELECT s.pfr_player_id, n.player_gsis_id, count(DISTINCT (s.season, s.week)) AS weeks
  FROM snap_counts s JOIN nextgen_stats n
    ON s.season = n.season AND s.week = n.week AND s.team = n.team_abbr
       AND lower(trim(s.player)) = lower(trim(n.player_display_name))
  WHERE s.pfr_player_id IS NOT NULL AND n.player_gsis_id IS NOT NULL
  GROUP BY ALL
)
SELECT * FROM pairs
WHERE pfr_player_id IN (SELECT pfr_player_id FROM pairs GROUP BY 1 HAVING count(*) = 1)
  AND player_gsis_id IN (SELECT player_gsis_id FROM pairs GROUP BY 1 HAVING count(*) = 1)
