WITH cur AS (
  SELECT * FROM plays
  QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY feed_ts DESC) = 1
),
checked AS (SELECT game_id, play_id, 
  (down IS NOT NULL AND down NOT BETWEEN 1 AND 4) AS down_range,
  (ydstogo IS NOT NULL AND ydstogo NOT BETWEEN 0 AND 99) AS ydstogo_range,
  (yardline_100 IS NOT NULL AND yardline_100 NOT BETWEEN 1 AND 99) AS yardline_range,
  (qtr IS NOT NULL AND qtr NOT BETWEEN 1 AND 5) AS qtr_range,
  (posteam_timeouts_remaining IS NOT NULL AND defteam_timeouts_remaining IS NOT NULL
   AND (posteam_timeouts_remaining NOT BETWEEN 0 AND 3 OR defteam_timeouts_remaining NOT BETWEEN 0 AND 3)) AS timeout_range,
  (score_differential IS NOT NULL AND posteam_score IS NOT NULL AND defteam_score IS NOT NULL
   AND score_differential <> posteam_score - defteam_score) AS score_mismatch,
  (play_type IS NOT NULL AND play_type NOT IN ('run', 'pass', 'punt', 'field_goal', 'kickoff',
   'extra_point', 'no_play', 'qb_kneel', 'qb_spike')) AS play_type_unknown FROM cur)
SELECT game_id, play_id, rule FROM (
  UNPIVOT checked ON down_range, ydstogo_range, yardline_range, qtr_range, timeout_range,
                     score_mismatch, play_type_unknown
  INTO NAME rule VALUE broken)
WHERE broken
