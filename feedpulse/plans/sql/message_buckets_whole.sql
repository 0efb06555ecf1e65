-- message metrics per non-empty 15-minute bucket over the whole log.
SELECT to_timestamp(floor(epoch(time) / 900) * 900) AS ts,
       CAST(count(DISTINCT user_id) AS BIGINT) AS message_users,
       CAST(count(*) AS BIGINT) AS messages
FROM message_actions
WHERE user_id IS NOT NULL
GROUP BY 1
