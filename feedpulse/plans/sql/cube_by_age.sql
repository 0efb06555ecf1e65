-- The age slice of the 2025-03-28 cube: six measures summed per age value.
SELECT event_date,
       CAST(sum(views) AS BIGINT) AS views, CAST(sum(likes) AS BIGINT) AS likes,
       CAST(sum(messages_sent) AS BIGINT) AS messages_sent, CAST(sum(users_sent) AS BIGINT) AS users_sent,
       CAST(sum(messages_received) AS BIGINT) AS messages_received,
       CAST(sum(users_received) AS BIGINT) AS users_received,
       'age' AS dimension, CAST(age AS VARCHAR) AS dimension_value
FROM (@user_day_activity@) u
WHERE age IS NOT NULL
GROUP BY event_date, age
