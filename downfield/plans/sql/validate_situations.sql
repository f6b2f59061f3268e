WITH checks AS (
  SELECT case_id,
    (posteam IS NOT NULL AND posteam NOT IN (SELECT team_abbr FROM teams)) AS unknown_posteam,
    (defteam IS NOT NULL AND defteam NOT IN (SELECT team_abbr FROM teams)) AS unknown_defteam,
    (down IS NULL OR ydstogo IS NULL OR yardline_100 IS NULL OR goal_to_go IS NULL
     OR quarter_seconds_remaining IS NULL OR game_seconds_remaining IS NULL OR game_half IS NULL
     OR score_differential IS NULL OR wp IS NULL OR vegas_wp IS NULL OR ep IS NULL
     OR posteam_timeouts_remaining IS NULL OR defteam_timeouts_remaining IS NULL
     OR posteam IS NULL OR defteam IS NULL OR posteam_type IS NULL OR div_game IS NULL
     OR isnan(wp) OR isnan(vegas_wp) OR isnan(ep)) AS missing_input,
    COALESCE(down NOT BETWEEN 1 AND 4, false) AS down_range,
    COALESCE(yardline_100 NOT BETWEEN 1 AND 99, false) AS yardline_range,
    (COALESCE(wp NOT BETWEEN 0 AND 1, false) OR COALESCE(vegas_wp NOT BETWEEN 0 AND 1, false)) AS probability_range,
    COALESCE(game_half NOT IN ('Half1', 'Half2', 'Overtime'), false) AS half_unknown
  FROM situations
)
SELECT case_id, problem FROM (
  UNPIVOT checks ON unknown_posteam, unknown_defteam, missing_input,
                    down_range, yardline_range, probability_range, half_unknown
  INTO NAME problem VALUE found)
WHERE found
