-- Per (arm, user) over 2025-03-10..16: likes, views and CTR (NULL without views).
SELECT exp_group, user_id, likes, views, CASE WHEN views > 0 THEN likes::DOUBLE / views END AS ctr
FROM (
  SELECT exp_group, user_id,
         CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
         CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views
  FROM feed_actions
  WHERE CAST(timezone('UTC', time) AS DATE) BETWEEN DATE '2025-03-10' AND DATE '2025-03-16'
    AND user_id IS NOT NULL AND exp_group IS NOT NULL
  GROUP BY exp_group, user_id
) g
