-- feed metrics per closed 15-minute bucket seen by the alert run at 2025-03-22 19:20 UTC.
SELECT to_timestamp(floor(epoch(time) / 900) * 900) AS ts,
       CAST(timezone('UTC', to_timestamp(floor(epoch(time) / 900) * 900)) AS DATE) AS day,
       strftime(timezone('UTC', to_timestamp(floor(epoch(time) / 900) * 900)), '%H:%M') AS hm,
       CAST(count(DISTINCT user_id) AS BIGINT) AS feed_users,
       CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
       CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes
FROM feed_actions
WHERE user_id IS NOT NULL
  AND time >= TIMESTAMPTZ '2025-03-21 00:00:00+00' AND time < TIMESTAMPTZ '2025-03-22 19:15:00+00'
GROUP BY 1, 2, 3
