WITH ids AS (
  SELECT DISTINCT nflverse_game_id, play_id, 1 AS off, trim(x) AS player_id
  FROM participation, unnest(string_split(offense_players, ';')) AS u(x)
  WHERE trim(x) <> ''
  UNION ALL
  SELECT DISTINCT nflverse_game_id, play_id, 0 AS off, trim(x) AS player_id
  FROM participation, unnest(string_split(defense_players, ';')) AS u(x)
  WHERE trim(x) <> ''
)
SELECT player_id, CAST(sum(off) AS BIGINT) AS offense_plays, CAST(sum(1 - off) AS BIGINT) AS defense_plays,
       CAST(count(DISTINCT nflverse_game_id) AS BIGINT) AS games
FROM ids GROUP BY player_id
