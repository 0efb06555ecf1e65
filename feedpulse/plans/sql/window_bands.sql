-- Centred bands and previous value over the series an alert run at 2025-03-22 19:20 UTC sees.
SELECT metric, ts, value, avg(up) OVER w AS up, avg(down) OVER w AS down,
       lag(value) OVER (PARTITION BY metric ORDER BY ts) AS previous,
       row_number() OVER (PARTITION BY metric ORDER BY ts DESC) AS from_end
FROM (@iqr_fences_window@) f
WINDOW w AS (PARTITION BY metric ORDER BY ts ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
