-- The last bucket of each metric judged against its centred band.
SELECT metric, ts, value, up, down, coalesce(value > up OR value < down, false) AS is_alert
FROM (@window_bands@) b WHERE from_end = 1
