-- Users who both sent and received on 2025-03-28, with their latest non-null sender attributes of the day.
WITH day_rows AS (
  SELECT * FROM message_actions
  WHERE CAST(timezone('UTC', time) AS DATE) = DATE '2025-03-28'
), sent AS (
  SELECT user_id,
         CAST(count(receiver_id) AS BIGINT) AS messages_sent,
         CAST(count(DISTINCT receiver_id) AS BIGINT) AS users_sent,
         (max(struct_pack(t := time, v := gender)) FILTER (WHERE gender IS NOT NULL)).v AS gender,
         (max(struct_pack(t := time, v := age)) FILTER (WHERE age IS NOT NULL)).v AS age,
         (max(struct_pack(t := time, v := os)) FILTER (WHERE os IS NOT NULL)).v AS os
  FROM day_rows WHERE user_id IS NOT NULL GROUP BY user_id
), received AS (
  SELECT receiver_id AS user_id,
         CAST(count(user_id) AS BIGINT) AS messages_received,
         CAST(count(DISTINCT user_id) AS BIGINT) AS users_received
  FROM day_rows WHERE receiver_id IS NOT NULL GROUP BY receiver_id
)
SELECT DATE '2025-03-28' AS event_date, s.user_id, s.gender, s.age, s.os,
       s.messages_sent, s.users_sent, r.messages_received, r.users_received
FROM sent s JOIN received r USING (user_id)
