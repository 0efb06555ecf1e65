-- The app report's eight KPIs per day of the week before 2025-03-29.
SELECT day, CAST(count(*) AS BIGINT) AS dau,
       CAST(sum(views) AS BIGINT) AS views, CAST(sum(likes) AS BIGINT) AS likes,
       CAST(sum(messages) AS BIGINT) AS messages,
       avg(ctr) AS ctr, avg(views_per_user) AS views_per_user, avg(likes_per_user) AS likes_per_user,
       avg(messages_per_user) AS messages_per_user
FROM (@app_user_day@) u
GROUP BY day
