WITH cur AS (
  SELECT * FROM plays
  QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY feed_ts DESC) = 1
),
p AS (
  SELECT game_id, posteam AS team, count(*) AS offense_plays FROM cur
  WHERE posteam IS NOT NULL AND play_type IN ('run', 'pass', 'no_play', 'qb_kneel')
  GROUP BY ALL
),
s AS (SELECT game_id, team, max(offense_snaps) AS max_offense_snaps FROM snap_counts GROUP BY ALL)
SELECT COALESCE(p.game_id, s.game_id) AS game_id, COALESCE(p.team, s.team) AS team,
       CAST(COALESCE(offense_plays, 0) AS BIGINT) AS offense_plays,
       CAST(COALESCE(max_offense_snaps, 0) AS BIGINT) AS max_offense_snaps,
       CAST(COALESCE(offense_plays, 0) - COALESCE(max_offense_snaps, 0) AS BIGINT) AS difference
FROM p FULL OUTER JOIN s ON p.game_id = s.game_id AND p.team = s.team
