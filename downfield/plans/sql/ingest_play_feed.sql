SELECT season, CAST(count(*) AS BIGINT) AS "rows", CAST(count(DISTINCT game_id) AS BIGINT) AS games
FROM plays WHERE season IN (2024) GROUP BY season
