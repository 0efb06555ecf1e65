-- Raw interquartile fences, a = 4.
SELECT metric, ts, value, q25, q75, q75 - q25 AS iqr,
       q75 + 4 * (q75 - q25) AS up, q25 - 4 * (q75 - q25) AS down
FROM (@rolling_quartiles@) q
