-- Centred bands: mean of the raw fences from three rows before to three rows after.
SELECT metric, ts, value, avg(up) OVER w AS up, avg(down) OVER w AS down
FROM (@iqr_fences@) f
WINDOW w AS (PARTITION BY metric ORDER BY ts ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
