-- Users active again on each day after their first, by first day and earliest known source.
WITH actions AS (
  SELECT user_id, time, source FROM feed_actions WHERE user_id IS NOT NULL
  UNION ALL SELECT user_id, time, source FROM message_actions WHERE user_id IS NOT NULL
), days AS (
  SELECT DISTINCT user_id, (time AT TIME ZONE 'UTC')::DATE AS day FROM actions
), sources AS (
  SELECT user_id, source FROM actions WHERE source IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY time, source DESC) = 1
), users AS (
  SELECT user_id, min(day) AS cohort_date, any_value(s.source) AS source
  FROM days LEFT JOIN sources s USING (user_id) GROUP BY user_id
), sizes AS (
  SELECT cohort_date, source, count(*) AS cohort_users FROM users GROUP BY ALL
)
SELECT u.cohort_date, u.source, (d.day - u.cohort_date)::INT AS day_number, z.cohort_users,
       count(*) AS active_users, count(*) / z.cohort_users AS retention
FROM users u JOIN days d USING (user_id)
JOIN sizes z ON z.cohort_date = u.cohort_date AND z.source IS NOT DISTINCT FROM u.source
GROUP BY u.cohort_date, u.source, d.day, z.cohort_users
