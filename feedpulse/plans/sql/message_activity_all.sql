-- Everyone who sent or received on 2025-03-28; attributes fall back to the latest over all sent rows.
WITH day_rows AS (
  SELECT * FROM message_actions
  WHERE CAST(timezone('UTC', time) AS DATE) = DATE '2025-03-28'
), sent AS (
  SELECT user_id,
         count(receiver_id) AS messages_sent,
         count(DISTINCT receiver_id) AS users_sent,
         (max(struct_pack(t := time, v := gender)) FILTER (WHERE gender IS NOT NULL)).v AS gender,
         (max(struct_pack(t := time, v := age)) FILTER (WHERE age IS NOT NULL)).v AS age,
         (max(struct_pack(t := time, v := os)) FILTER (WHERE os IS NOT NULL)).v AS os
  FROM day_rows WHERE user_id IS NOT NULL GROUP BY user_id
), received AS (
  SELECT receiver_id AS user_id,
         count(user_id) AS messages_received,
         count(DISTINCT user_id) AS users_received
  FROM day_rows WHERE receiver_id IS NOT NULL GROUP BY receiver_id
), history AS (
  SELECT user_id,
         (max(struct_pack(t := time, v := gender)) FILTER (WHERE gender IS NOT NULL)).v AS gender,
         (max(struct_pack(t := time, v := age)) FILTER (WHERE age IS NOT NULL)).v AS age,
         (max(struct_pack(t := time, v := os)) FILTER (WHERE os IS NOT NULL)).v AS os
  FROM message_actions WHERE user_id IS NOT NULL GROUP BY user_id
), both_sides AS (
  SELECT coalesce(s.user_id, r.user_id) AS user_id, s.gender, s.age, s.os,
         coalesce(s.messages_sent, 0) AS messages_sent, coalesce(s.users_sent, 0) AS users_sent,
         coalesce(r.messages_received, 0) AS messages_received,
         coalesce(r.users_received, 0) AS users_received
  FROM sent s FULL JOIN received r ON s.user_id = r.user_id
)
SELECT DATE '2025-03-28' AS event_date, b.user_id,
       coalesce(b.gender, h.gender) AS gender, coalesce(b.age, h.age) AS age, coalesce(b.os, h.os) AS os,
       CAST(b.messages_sent AS BIGINT) AS messages_sent, CAST(b.users_sent AS BIGINT) AS users_sent,
       CAST(b.messages_received AS BIGINT) AS messages_received,
       CAST(b.users_received AS BIGINT) AS users_received
FROM both_sides b LEFT JOIN history h USING (user_id)
