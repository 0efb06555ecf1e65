-- Rows delivered after a time at least 7 hours past the end of their bucket, per log and day.
WITH actions AS (
  SELECT 'feed' AS log, delivered_at, time FROM feed_deliveries WHERE user_id IS NOT NULL
  UNION ALL SELECT 'message', delivered_at, time FROM message_deliveries WHERE user_id IS NOT NULL
), marks AS (
  SELECT log, delivered_at, max(max(time)) OVER (PARTITION BY log ORDER BY delivered_at
         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_mark
  FROM actions GROUP BY log, delivered_at
)
SELECT log, (time AT TIME ZONE 'UTC')::DATE AS day, count(*) AS late_rows
FROM actions JOIN marks USING (log, delivered_at)
WHERE time_bucket(INTERVAL 15 MINUTE, time) + INTERVAL 15 MINUTE <= high_mark - INTERVAL 7 HOUR
GROUP BY ALL
