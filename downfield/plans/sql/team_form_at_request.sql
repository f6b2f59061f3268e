WITH known AS (
  SELECT s.case_id, s.posteam AS case_posteam, s.defteam AS case_defteam,
         p.season, p.posteam, p.defteam, p.play_type, CASE WHEN NOT isnan(p.epa) THEN p.epa END AS epa
  FROM situations s JOIN plays p ON p.feed_ts <= s.requested_at
  QUALIFY row_number() OVER (PARTITION BY s.case_id, p.game_id, p.play_id ORDER BY p.feed_ts DESC) = 1
),
offense AS (
  SELECT case_id, season, count(*) AS plays, avg(CAST(play_type = 'pass' AS INTEGER)) AS pass_ratio, avg(epa) AS epa
  FROM known WHERE play_type IN ('run', 'pass') AND posteam = case_posteam
  GROUP BY case_id, season
  QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY season DESC) = 1
),
defense AS (
  SELECT case_id, season, count(*) AS plays, avg(CAST(play_type = 'pass' AS INTEGER)) AS pass_ratio, avg(epa) AS epa
  FROM known WHERE play_type IN ('run', 'pass') AND defteam = case_defteam
  GROUP BY case_id, season
  QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY season DESC) = 1
)
SELECT s.case_id, o.season AS offense_season, coalesce(o.plays, 0) AS offense_plays,
       o.pass_ratio AS offense_pass_ratio, o.epa AS offense_epa,
       d.season AS defense_season, coalesce(d.plays, 0) AS defense_plays,
       d.pass_ratio AS defense_pass_ratio, d.epa AS defense_epa
FROM situations s LEFT JOIN offense o USING (case_id) LEFT JOIN defense d USING (case_id)
