-- Alerts of one run per delivery, each over all rows delivered by then.
WITH rows_in AS (
  SELECT 'feed' AS log, delivered_at, time, user_id, action FROM feed_deliveries
  UNION ALL SELECT 'message', delivered_at, time, user_id, NULL FROM message_deliveries
), runs AS (SELECT DISTINCT delivered_at AS run_at FROM rows_in
), buckets AS (
  SELECT run_at, log, to_timestamp(floor(epoch(time) / 900) * 900) AS ts, count(DISTINCT user_id) AS users, count(*) AS n,
         count(*) FILTER (WHERE action = 'view') AS views, count(*) FILTER (WHERE action = 'like') AS likes
  FROM runs JOIN rows_in ON delivered_at <= run_at
   AND time >= timezone('UTC', date_trunc('day', timezone('UTC', run_at)) - INTERVAL 1 DAY)
   AND time < to_timestamp(floor(epoch(run_at) / 900) * 900)
  WHERE user_id IS NOT NULL GROUP BY ALL
), series AS (
  SELECT run_at, 'feed_users' AS metric, ts, users::DOUBLE AS value FROM buckets WHERE log = 'feed'
  UNION ALL SELECT run_at, 'views', ts, views::DOUBLE FROM buckets WHERE log = 'feed'
  UNION ALL SELECT run_at, 'likes', ts, likes::DOUBLE FROM buckets WHERE log = 'feed'
  UNION ALL SELECT run_at, 'message_users', ts, users::DOUBLE FROM buckets WHERE log = 'message'
  UNION ALL SELECT run_at, 'messages', ts, n::DOUBLE FROM buckets WHERE log = 'message'
), quartiles AS (
  SELECT *, CASE WHEN count(value) OVER w = 7 THEN quantile_cont(value, 0.25) OVER w END AS q25,
         CASE WHEN count(value) OVER w = 7 THEN quantile_cont(value, 0.75) OVER w END AS q75
  FROM series WINDOW w AS (PARTITION BY run_at, metric ORDER BY ts ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
), bands AS (
  SELECT run_at, metric, ts, value, avg(q75 + 4 * (q75 - q25)) OVER w AS up, avg(q25 - 4 * (q75 - q25)) OVER w AS down,
         lag(value) OVER (PARTITION BY run_at, metric ORDER BY ts) AS previous,
         row_number() OVER (PARTITION BY run_at, metric ORDER BY ts DESC) AS from_end
  FROM quartiles WINDOW w AS (PARTITION BY run_at, metric ORDER BY ts ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
)
SELECT run_at, metric, ts, value, up, down, CASE WHEN previous <> 0 THEN abs(value / previous) END AS ratio_to_previous
FROM bands WHERE from_end = 1 AND (value > up OR value < down)
