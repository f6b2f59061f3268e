WITH cur AS (
  SELECT * FROM plays
  QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY feed_ts DESC) = 1
),
games AS (
  SELECT * FROM cur QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY play_id) = 1
),
part AS (SELECT DISTINCT * FROM participation),
results AS (SELECT DISTINCT * FROM play_results),
snaps AS (SELECT DISTINCT * FROM snap_counts),
tracked AS (SELECT DISTINCT * FROM nextgen_stats),
codes AS (SELECT DISTINCT team_abbr FROM teams)
SELECT 'games' AS table_name, (SELECT count(*) FROM games) AS rows,
       (SELECT count(*) FROM games WHERE home_team NOT IN (FROM codes) OR away_team NOT IN (FROM codes)) AS orphans
UNION ALL
SELECT 'plays', (SELECT count(*) FROM cur),
       (SELECT count(*) FROM cur WHERE posteam NOT IN (FROM codes) OR defteam NOT IN (FROM codes))
UNION ALL
SELECT 'teams', (SELECT count(*) FROM (SELECT DISTINCT * FROM teams)), 0
UNION ALL
SELECT 'participation', (SELECT count(*) FROM part),
       (SELECT count(*) FROM part p ANTI JOIN cur c
        ON p.nflverse_game_id = c.game_id AND p.play_id = c.play_id)
UNION ALL
SELECT 'play_results', (SELECT count(*) FROM results),
       (SELECT count(*) FROM results r ANTI JOIN cur c ON r.game_id = c.game_id AND r.play_id = c.play_id)
UNION ALL
SELECT 'snap_counts', (SELECT count(*) FROM snaps),
       (SELECT count(*) FROM snaps WHERE team NOT IN (FROM codes) OR opponent NOT IN (FROM codes)
        OR game_id NOT IN (SELECT game_id FROM games))
UNION ALL
SELECT 'nextgen_stats', (SELECT count(*) FROM tracked),
       (SELECT count(*) FROM tracked WHERE team_abbr NOT IN (FROM codes))
