-- abs(value / previous value) per metric; NULL for the first row or a previous 0.
SELECT metric, ts, value,
       CASE WHEN lag(value) OVER w <> 0 THEN abs(value / lag(value) OVER w) END AS ratio
FROM (@alert_series@) s
WINDOW w AS (PARTITION BY metric ORDER BY ts)
