WITH RECURSIVE cur AS (
  SELECT * FROM plays
  QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY feed_ts DESC) = 1
),
teams_known AS (
  SELECT game_id, play_id, play_type, drive, yards_gained, yrdln, yardline_100 AS y0, down AS d0,
         ydstogo AS t0, posteam AS p0, defteam AS f0,
         coalesce(posteam, CASE defteam WHEN home_team THEN away_team WHEN away_team THEN home_team END) AS posteam,
         coalesce(defteam, CASE posteam WHEN home_team THEN away_team WHEN away_team THEN home_team END) AS defteam,
         row_number() OVER (PARTITION BY game_id ORDER BY play_id) AS n
  FROM cur WHERE drive IS NOT NULL OR play_type IS NOT NULL
),
line_known AS (
  SELECT *, coalesce(y0, CASE
           WHEN yrdln = 'MID 50' THEN 50
           WHEN NOT regexp_full_match(yrdln, '.* -?[0-9]+') THEN NULL
           WHEN regexp_extract(yrdln, '^(.*) (-?[0-9]+)$', 1) = defteam
             THEN TRY_CAST(regexp_extract(yrdln, '^(.*) (-?[0-9]+)$', 2) AS INTEGER)
           WHEN regexp_extract(yrdln, '^(.*) (-?[0-9]+)$', 1) = posteam
             THEN 100 - TRY_CAST(regexp_extract(yrdln, '^(.*) (-?[0-9]+)$', 2) AS INTEGER) END) AS line
  FROM teams_known
),
walk AS (
  SELECT game_id, n, play_type, drive, yards_gained AS gain, d0 AS down, t0 AS togo
  FROM line_known WHERE n = 1
  UNION ALL
  SELECT l.game_id, l.n, l.play_type, l.drive, l.yards_gained,
         coalesce(l.d0, CASE
           WHEN w.drive <> l.drive THEN 1
           WHEN w.drive = l.drive AND w.play_type = 'kickoff' THEN 1
           WHEN w.drive = l.drive AND w.play_type IN ('run', 'pass') AND w.gain >= w.togo THEN 1
           WHEN w.drive = l.drive AND w.play_type IN ('run', 'pass') AND w.gain < w.togo AND w.down < 4
             THEN w.down + 1 END),
         coalesce(l.t0, CASE
           WHEN w.drive <> l.drive OR (w.drive = l.drive AND w.play_type = 'kickoff')
                OR (w.drive = l.drive AND w.play_type IN ('run', 'pass') AND w.gain >= w.togo)
             THEN CASE WHEN l.line < 10 THEN l.line WHEN l.line >= 10 THEN 10 END
           WHEN w.drive = l.drive AND w.play_type IN ('run', 'pass') AND w.gain < w.togo AND w.down < 4
             THEN w.togo - w.gain END)
  FROM walk w JOIN line_known l ON l.game_id = w.game_id AND l.n = w.n + 1
)
SELECT l.game_id, l.play_id, l.play_type, l.posteam, l.defteam, l.line AS yardline_100,
       w.down, w.togo AS ydstogo,
       CAST((l.p0 IS NULL AND l.posteam IS NOT NULL) AS INTEGER)
         + CAST((l.f0 IS NULL AND l.defteam IS NOT NULL) AS INTEGER)
         + CAST((l.y0 IS NULL AND l.line IS NOT NULL) AS INTEGER)
         + CAST((l.d0 IS NULL AND w.down IS NOT NULL) AS INTEGER)
         + CAST((l.t0 IS NULL AND w.togo IS NOT NULL) AS INTEGER) AS restored
FROM line_known l JOIN walk w USING (game_id, n)
WHERE l.play_type IN ('run', 'pass', 'punt', 'field_goal')
