-- Likes and views per (user, os, gender, age) on 2025-03-28.
SELECT DATE '2025-03-28' AS event_date, user_id, os, gender, age,
       CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
       CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views
FROM feed_actions
WHERE CAST(timezone('UTC', time) AS DATE) = DATE '2025-03-28' AND user_id IS NOT NULL
GROUP BY user_id, os, gender, age
