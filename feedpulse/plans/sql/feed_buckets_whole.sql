-- feed metrics per non-empty 15-minute bucket over the whole log.
SELECT to_timestamp(floor(epoch(time) / 900) * 900) AS ts,
       CAST(count(DISTINCT user_id) AS BIGINT) AS feed_users,
       CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
       CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes
FROM feed_actions
WHERE user_id IS NOT NULL
GROUP BY 1
