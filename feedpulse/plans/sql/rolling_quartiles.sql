-- Linearly interpolated quartiles of the seven previous buckets; NULL until seven exist.
SELECT metric, ts, value,
       CASE WHEN count(value) OVER w = 7 THEN quantile_cont(value, 0.25) OVER w END AS q25,
       CASE WHEN count(value) OVER w = 7 THEN quantile_cont(value, 0.75) OVER w END AS q75
FROM (@alert_series@) s
WINDOW w AS (PARTITION BY metric ORDER BY ts ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
