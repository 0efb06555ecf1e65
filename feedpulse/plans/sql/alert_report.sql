-- Chart rows of each alerting metric: its window series with centred bands.
SELECT metric, ts, value, up, down FROM (@window_bands@) b
WHERE metric IN (SELECT metric FROM (@detect_alerts@) a)
