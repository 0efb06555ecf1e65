-- Raw fences over the series an alert run at 2025-03-22 19:20 UTC sees.
WITH q AS (
  SELECT metric, ts, value,
         CASE WHEN count(value) OVER w = 7 THEN quantile_cont(value, 0.25) OVER w END AS q25,
         CASE WHEN count(value) OVER w = 7 THEN quantile_cont(value, 0.75) OVER w END AS q75
  FROM (@alert_series_window@) s
  WINDOW w AS (PARTITION BY metric ORDER BY ts ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT metric, ts, value, q75 + 4 * (q75 - q25) AS up, q25 - 4 * (q75 - q25) AS down FROM q
