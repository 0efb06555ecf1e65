-- The 2025-03-28 cube over every active user; a NULL attribute counts under 'unknown'.
WITH u AS (@user_day_activity_all@)
SELECT event_date,
       CAST(sum(views) AS BIGINT) AS views, CAST(sum(likes) AS BIGINT) AS likes,
       CAST(sum(messages_sent) AS BIGINT) AS messages_sent, CAST(sum(users_sent) AS BIGINT) AS users_sent,
       CAST(sum(messages_received) AS BIGINT) AS messages_received,
       CAST(sum(users_received) AS BIGINT) AS users_received,
       dimension, dimension_value
FROM (
  SELECT *, 'gender' AS dimension, coalesce(CAST(gender AS VARCHAR), 'unknown') AS dimension_value FROM u
  UNION ALL SELECT *, 'os', coalesce(os, 'unknown') FROM u
  UNION ALL SELECT *, 'age', coalesce(CAST(age AS VARCHAR), 'unknown') FROM u
) x
GROUP BY event_date, dimension, dimension_value
