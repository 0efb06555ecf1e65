-- Audience counts on the latest day of the week.
WITH u AS (@app_user_day@)
SELECT day,
       CAST(count(*) FILTER (WHERE os = 'Android') AS BIGINT) AS users_android,
       CAST(count(*) FILTER (WHERE os = 'iOS') AS BIGINT) AS users_ios,
       CAST(count(*) FILTER (WHERE source = 'organic') AS BIGINT) AS users_organic,
       CAST(count(*) FILTER (WHERE source = 'ads') AS BIGINT) AS users_ads,
       CAST(count(*) FILTER (WHERE messages > 0) AS BIGINT) AS users_with_messages,
       CAST(count(*) FILTER (WHERE messages = 0) AS BIGINT) AS users_feed_only
FROM u WHERE day = (SELECT max(day) FROM u)
GROUP BY day
