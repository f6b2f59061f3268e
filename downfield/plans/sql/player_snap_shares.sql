WITH s AS (SELECT DISTINCT * FROM snap_counts)
SELECT pfr_player_id, season, CAST(count(DISTINCT game_id) AS BIGINT) AS games,
       CAST(sum(offense_snaps) AS BIGINT) AS offense_snaps,
       CAST(sum(defense_snaps) AS BIGINT) AS defense_snaps,
       CAST(COALESCE(sum(COALESCE(st_snaps, 0)), 0) AS BIGINT) AS st_snaps,
       avg(offense_pct) AS mean_offense_pct
FROM s GROUP BY pfr_player_id, season
