-- Buckets strictly outside their causal band (mean of the raw fences of the row and the three before).
WITH b AS (
  SELECT metric, ts, value, avg(up) OVER w AS up, avg(down) OVER w AS down
  FROM (@iqr_fences@) f
  WINDOW w AS (PARTITION BY metric ORDER BY ts ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
)
SELECT metric, ts, value, up, down FROM b WHERE value > up OR value < down
