-- Per feed user and day over 2025-03-22..28: latest attributes, feed measures and messages sent.
WITH f AS (
  SELECT CAST(timezone('UTC', time) AS DATE) AS day, user_id,
         (max(struct_pack(t := time, v := os)) FILTER (WHERE os IS NOT NULL)).v AS os,
         (max(struct_pack(t := time, v := gender)) FILTER (WHERE gender IS NOT NULL)).v AS gender,
         (max(struct_pack(t := time, v := country)) FILTER (WHERE country IS NOT NULL)).v AS country,
         (max(struct_pack(t := time, v := source)) FILTER (WHERE source IS NOT NULL)).v AS source,
         count(*) FILTER (WHERE action = 'view' AND post_id IS NOT NULL) AS views,
         count(*) FILTER (WHERE action = 'like' AND post_id IS NOT NULL) AS likes,
         count(*) FILTER (WHERE action = 'view') AS view_rows,
         count(*) FILTER (WHERE action = 'like') AS like_rows
  FROM feed_actions
  WHERE CAST(timezone('UTC', time) AS DATE) BETWEEN DATE '2025-03-22' AND DATE '2025-03-28'
    AND user_id IS NOT NULL
  GROUP BY 1, 2
), m AS (
  SELECT CAST(timezone('UTC', time) AS DATE) AS day, user_id, count(*) AS messages
  FROM message_actions
  WHERE CAST(timezone('UTC', time) AS DATE) BETWEEN DATE '2025-03-22' AND DATE '2025-03-28'
    AND user_id IS NOT NULL
  GROUP BY 1, 2
)
SELECT f.day, date_trunc('month', f.day)::DATE AS month, f.user_id, os, gender, country, source,
       CAST(views AS BIGINT) AS views, CAST(likes AS BIGINT) AS likes,
       CASE WHEN views > 0 THEN round_even(likes::DOUBLE / views * 100, 0) / 100 END AS ctr,
       CASE WHEN view_rows > 0 THEN round_even(view_rows::DOUBLE * 100, 0) / 100 END AS views_per_user,
       CASE WHEN like_rows > 0 THEN round_even(like_rows::DOUBLE * 100, 0) / 100 END AS likes_per_user,
       CAST(coalesce(m.messages, 0) AS BIGINT) AS messages,
       coalesce(m.messages, 0)::DOUBLE AS messages_per_user
FROM f LEFT JOIN m ON f.day = m.day AND f.user_id = m.user_id
