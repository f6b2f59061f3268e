WITH v AS (SELECT DISTINCT game_id, play_id, feed_ts FROM plays),
g AS (SELECT game_id, min(feed_ts) AS first_ts FROM v GROUP BY game_id),
per_play AS (SELECT game_id, play_id, count(*) AS versions FROM v GROUP BY ALL)
SELECT g.game_id,
       (SELECT CAST(count(*) AS BIGINT) FROM per_play p WHERE p.game_id = g.game_id) AS plays,
       (SELECT CAST(count(*) AS BIGINT) FROM per_play p WHERE p.game_id = g.game_id AND p.versions > 1) AS corrected_plays,
       (SELECT CAST(count(*) AS BIGINT) FROM v WHERE v.game_id = g.game_id
          AND v.feed_ts > g.first_ts + INTERVAL 24 HOUR) AS late_versions,
       (SELECT max(feed_ts) FROM v WHERE v.game_id = g.game_id) AS last_feed_ts
FROM g
