-- Messages sent per (day, sender profile) over 2025-03-22..28.
SELECT CAST(timezone('UTC', time) AS DATE) AS day,
       date_trunc('month', CAST(timezone('UTC', time) AS DATE))::DATE AS month,
       user_id, os, gender, country, source,
       CAST(count(*) AS BIGINT) AS messages, count(*)::DOUBLE AS messages_per_user
FROM message_actions
WHERE CAST(timezone('UTC', time) AS DATE) BETWEEN DATE '2025-03-22' AND DATE '2025-03-28'
  AND user_id IS NOT NULL
GROUP BY 1, 2, 3, 4, 5, 6, 7
