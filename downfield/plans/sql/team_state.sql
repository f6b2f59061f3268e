WITH cur AS (
  SELECT * FROM plays
  QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY feed_ts DESC) = 1
)
SELECT game_id, play_id, posteam, defteam, posteam_score, defteam_score,
       posteam_score - defteam_score AS score_differential,
       CASE WHEN posteam = home_team THEN posteam_score WHEN posteam = away_team THEN defteam_score END AS home_score,
       CASE WHEN posteam = home_team THEN defteam_score WHEN posteam = away_team THEN posteam_score END AS away_score,
       posteam_timeouts_remaining, defteam_timeouts_remaining
FROM cur
