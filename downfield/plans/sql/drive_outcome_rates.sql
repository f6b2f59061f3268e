WITH cur AS (
  SELECT * FROM plays
  QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY feed_ts DESC) = 1
),
drives AS (
  SELECT game_id, drive, arg_min_null(posteam, play_id) AS posteam, arg_min_null(season, play_id) AS season,
         bool_or(EXISTS (FROM play_results r WHERE r.game_id = cur.game_id AND r.play_id = cur.play_id
                         AND (r.interception = 1 OR r.fumble_lost = 1))) AS lost,
         COALESCE(bool_or(touchdown = 1), false) AS scored,
         bool_or(EXISTS (FROM play_results r WHERE r.game_id = cur.game_id AND r.play_id = cur.play_id
                         AND r.field_goal_result = 'made')) AS kicked,
         COALESCE(bool_or(play_type = 'punt'), false) AS punted
  FROM cur WHERE drive IS NOT NULL AND posteam IS NOT NULL GROUP BY game_id, drive
)
SELECT posteam, season, count(*) AS drives,
       avg(CAST(scored AND NOT lost AS DOUBLE)) AS touchdown_rate,
       avg(CAST(kicked AND NOT lost AND NOT scored AS DOUBLE)) AS field_goal_rate,
       avg(CAST(punted AND NOT lost AND NOT scored AND NOT kicked AS DOUBLE)) AS punt_rate,
       avg(CAST(lost AS DOUBLE)) AS turnover_rate
FROM drives GROUP BY posteam, season
