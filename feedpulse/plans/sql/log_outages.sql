WITH seen AS (
    SELECT 'feed' AS log, time_bucket(INTERVAL 15 MINUTE, time) AS ts FROM feed_actions
    UNION ALL
    SELECT 'message', time_bucket(INTERVAL 15 MINUTE, time) FROM message_actions
), counted AS (
    SELECT log, ts, count(*) AS n FROM seen GROUP BY log, ts
), span AS (
    SELECT log, unnest(generate_series(min(ts), max(ts), INTERVAL 15 MINUTE)) AS ts FROM counted GROUP BY log
), filled AS (
    SELECT log, ts, coalesce(n, 0) AS n, avg(coalesce(n, 0)) OVER (PARTITION BY log, epoch(ts)::BIGINT % 86400) AS usual
    FROM span LEFT JOIN counted USING (log, ts)
), numbered AS (
    SELECT *, epoch(ts)::BIGINT // 900 - row_number() OVER (PARTITION BY log ORDER BY ts) AS run FROM filled WHERE n = 0
)
SELECT log, min(ts) AS start_ts, max(ts) + INTERVAL 15 MINUTE AS end_ts, count(*) AS buckets, sum(usual)::DOUBLE AS expected_rows
FROM numbered GROUP BY log, run
