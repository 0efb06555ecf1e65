-- Metrics whose last bucket breaches its band, with the ratio to the bucket before.
SELECT metric, ts, value, up, down,
       CASE WHEN previous <> 0 THEN abs(value / previous) END AS ratio_to_previous
FROM (@window_bands@) b
WHERE from_end = 1 AND coalesce(value > up OR value < down, false)
