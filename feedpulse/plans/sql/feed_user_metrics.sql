-- Per (day, user, os, gender, country, source) over 2025-03-22..28: rounded CTR and per-user counts.
WITH g AS (
  SELECT CAST(timezone('UTC', time) AS DATE) AS day, user_id, os, gender, country, source,
         count(*) FILTER (WHERE action = 'view' AND post_id IS NOT NULL) AS views,
         count(*) FILTER (WHERE action = 'like' AND post_id IS NOT NULL) AS likes,
         count(*) FILTER (WHERE action = 'view') AS view_rows,
         count(*) FILTER (WHERE action = 'like') AS like_rows
  FROM feed_actions
  WHERE CAST(timezone('UTC', time) AS DATE) BETWEEN DATE '2025-03-22' AND DATE '2025-03-28'
    AND user_id IS NOT NULL
  GROUP BY 1, 2, 3, 4, 5, 6
)
SELECT day, date_trunc('month', day)::DATE AS month, user_id, os, gender, country, source,
       CAST(views AS BIGINT) AS views, CAST(likes AS BIGINT) AS likes,
       CASE WHEN views > 0 THEN round_even(likes::DOUBLE / views * 100, 0) / 100 END AS ctr,
       CASE WHEN view_rows > 0 THEN round_even(view_rows::DOUBLE * 100, 0) / 100 END AS views_per_user,
       CASE WHEN like_rows > 0 THEN round_even(like_rows::DOUBLE * 100, 0) / 100 END AS likes_per_user
FROM g
