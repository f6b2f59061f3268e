SELECT game_id, play_id, CAST(count(*) AS BIGINT) AS "rows",
       CAST(count(DISTINCT feed_ts) AS BIGINT) AS versions,
       CAST(count(*) - count(DISTINCT p) AS BIGINT) AS exact_repeats,
       min(feed_ts) AS first_feed_ts, max(feed_ts) AS last_feed_ts
FROM plays p
GROUP BY game_id, play_id
HAVING count(*) > 1
