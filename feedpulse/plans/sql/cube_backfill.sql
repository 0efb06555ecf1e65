-- The cube table after rebuilding 2025-03-01..28 from both logs (only users who both sent and
-- received count as message users); stored rows outside the range are unchanged.
WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2025-03-01', DATE '2025-03-29', INTERVAL 1 DAY) r(d)),
feed_day AS (
  SELECT CAST(timezone('UTC', time) AS DATE) AS event_date, user_id,
         count(*) FILTER (WHERE action = 'like') AS likes, count(*) FILTER (WHERE action = 'view') AS views,
         (max(struct_pack(t := time, v := gender)) FILTER (WHERE gender IS NOT NULL)).v AS gender,
         (max(struct_pack(t := time, v := os)) FILTER (WHERE os IS NOT NULL)).v AS os,
         (max(struct_pack(t := time, v := age)) FILTER (WHERE age IS NOT NULL)).v AS age
  FROM feed_actions
  WHERE CAST(timezone('UTC', time) AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-03-28' AND user_id IS NOT NULL
  GROUP BY 1, 2
), sent AS (
  SELECT CAST(timezone('UTC', time) AS DATE) AS event_date, user_id,
         count(receiver_id) AS messages_sent, count(DISTINCT receiver_id) AS users_sent,
         (max(struct_pack(t := time, v := gender)) FILTER (WHERE gender IS NOT NULL)).v AS gender,
         (max(struct_pack(t := time, v := age)) FILTER (WHERE age IS NOT NULL)).v AS age,
         (max(struct_pack(t := time, v := os)) FILTER (WHERE os IS NOT NULL)).v AS os
  FROM message_actions
  WHERE CAST(timezone('UTC', time) AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-03-28' AND user_id IS NOT NULL
  GROUP BY 1, 2
), received AS (
  SELECT CAST(timezone('UTC', time) AS DATE) AS event_date, receiver_id AS user_id,
         count(user_id) AS messages_received, count(DISTINCT user_id) AS users_received
  FROM message_actions
  WHERE CAST(timezone('UTC', time) AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-03-28' AND receiver_id IS NOT NULL
  GROUP BY 1, 2
), ma AS (
  SELECT s.event_date, s.user_id, s.gender, s.age, s.os, s.messages_sent, s.users_sent,
         r.messages_received, r.users_received
  FROM sent s JOIN received r ON s.event_date = r.event_date AND s.user_id = r.user_id
), u AS (
  SELECT coalesce(f.event_date, m.event_date) AS event_date, coalesce(f.user_id, m.user_id) AS user_id,
         coalesce(f.gender, m.gender) AS gender, coalesce(f.os, m.os) AS os, coalesce(f.age, m.age) AS age,
         coalesce(f.likes, 0) AS likes, coalesce(f.views, 0) AS views,
         coalesce(m.messages_sent, 0) AS messages_sent, coalesce(m.users_sent, 0) AS users_sent,
         coalesce(m.messages_received, 0) AS messages_received, coalesce(m.users_received, 0) AS users_received
  FROM feed_day f FULL JOIN ma m ON f.event_date = m.event_date AND f.user_id = m.user_id
), cube AS (
  SELECT event_date,
         CAST(sum(views) AS BIGINT) AS views, CAST(sum(likes) AS BIGINT) AS likes,
         CAST(sum(messages_sent) AS BIGINT) AS messages_sent, CAST(sum(users_sent) AS BIGINT) AS users_sent,
         CAST(sum(messages_received) AS BIGINT) AS messages_received,
         CAST(sum(users_received) AS BIGINT) AS users_received, dimension, dimension_value
  FROM (
    SELECT *, 'gender' AS dimension, CAST(gender AS VARCHAR) AS dimension_value FROM u WHERE gender IS NOT NULL
    UNION ALL SELECT *, 'os', os FROM u WHERE os IS NOT NULL
    UNION ALL SELECT *, 'age', CAST(age AS VARCHAR) FROM u WHERE age IS NOT NULL
  ) x GROUP BY event_date, dimension, dimension_value
)
SELECT * FROM cube_history WHERE event_date NOT BETWEEN DATE '2025-03-01' AND DATE '2025-03-28'
UNION ALL SELECT * FROM cube
