-- Change of every slice of the alerting metrics between the alert's bucket and the one before it.
WITH alerts AS (
  SELECT a.metric, a.ts, (SELECT max(s.ts) FROM (@alert_series_window@) s WHERE s.metric = a.metric AND s.ts < a.ts) AS previous_ts
  FROM (@detect_alerts@) a
), actions AS (
  SELECT 'feed' AS log, time_bucket(INTERVAL 15 MINUTE, time) AS bucket, user_id, action, gender::VARCHAR AS gender,
         age::VARCHAR AS age, country, os, source FROM feed_actions WHERE user_id IS NOT NULL
  UNION ALL
  SELECT 'messages', time_bucket(INTERVAL 15 MINUTE, time), user_id, NULL, gender::VARCHAR, age::VARCHAR, country, os, source
  FROM message_actions WHERE user_id IS NOT NULL
), slices AS (
  SELECT metric, a.ts, bucket = a.ts AS current, user_id, action,
         unnest(['gender', 'age', 'country', 'os', 'source']) AS dimension, unnest([gender, age, country, os, source]) AS dimension_value
  FROM actions JOIN alerts a ON bucket IN (a.ts, a.previous_ts)
   AND (log = 'messages') = (metric IN ('message_users', 'messages'))
), measured AS (
  SELECT metric, ts, current, dimension, dimension_value,
         CASE WHEN metric LIKE '%users' THEN count(DISTINCT user_id) WHEN metric = 'messages' THEN count(*)
              ELSE count(*) FILTER (WHERE action || 's' = metric) END AS n
  FROM slices GROUP BY metric, ts, current, dimension, dimension_value
)
SELECT metric, ts, dimension, dimension_value, coalesce(sum(n) FILTER (WHERE current), 0)::BIGINT AS value,
       coalesce(sum(n) FILTER (WHERE NOT current), 0)::BIGINT AS previous_value,
       (coalesce(sum(n) FILTER (WHERE current), 0) - coalesce(sum(n) FILTER (WHERE NOT current), 0))::BIGINT AS change
FROM measured GROUP BY metric, ts, dimension, dimension_value
