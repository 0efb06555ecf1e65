-- One row per user with feed rows on 2025-03-28 or in the both-sides message activity of that day.
WITH feed_day AS (
  SELECT user_id,
         count(*) FILTER (WHERE action = 'like') AS likes, count(*) FILTER (WHERE action = 'view') AS views,
         (max(struct_pack(t := time, v := gender)) FILTER (WHERE gender IS NOT NULL)).v AS gender,
         (max(struct_pack(t := time, v := os)) FILTER (WHERE os IS NOT NULL)).v AS os,
         (max(struct_pack(t := time, v := age)) FILTER (WHERE age IS NOT NULL)).v AS age
  FROM feed_actions
  WHERE CAST(timezone('UTC', time) AS DATE) = DATE '2025-03-28' AND user_id IS NOT NULL
  GROUP BY user_id
), ma AS (@message_activity@)
SELECT DATE '2025-03-28' AS event_date, coalesce(f.user_id, m.user_id) AS user_id,
       coalesce(f.gender, m.gender) AS gender, coalesce(f.os, m.os) AS os, coalesce(f.age, m.age) AS age,
       CAST(coalesce(f.likes, 0) AS BIGINT) AS likes, CAST(coalesce(f.views, 0) AS BIGINT) AS views,
       CAST(coalesce(m.messages_sent, 0) AS BIGINT) AS messages_sent,
       CAST(coalesce(m.users_sent, 0) AS BIGINT) AS users_sent,
       CAST(coalesce(m.messages_received, 0) AS BIGINT) AS messages_received,
       CAST(coalesce(m.users_received, 0) AS BIGINT) AS users_received
FROM feed_day f FULL JOIN ma m ON f.user_id = m.user_id
