-- Feed DAU, views, likes and CTR (ratio of sums) on 2025-03-28.
SELECT DATE '2025-03-28' AS event_date,
       CAST(count(DISTINCT user_id) AS BIGINT) AS dau,
       CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
       CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
       CASE WHEN count(*) FILTER (WHERE action = 'view') > 0
            THEN (count(*) FILTER (WHERE action = 'like'))::DOUBLE / count(*) FILTER (WHERE action = 'view') END AS ctr
FROM feed_actions
WHERE CAST(timezone('UTC', time) AS DATE) = DATE '2025-03-28' AND user_id IS NOT NULL
