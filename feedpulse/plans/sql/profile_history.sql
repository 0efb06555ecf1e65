WITH seen AS (
    SELECT user_id, time, gender, nullif(age, 0) AS age, country, os, source FROM feed_actions WHERE user_id IS NOT NULL
    UNION ALL
    SELECT user_id, time, gender, nullif(age, 0), country, os, source FROM message_actions WHERE user_id IS NOT NULL
), observed AS (
    SELECT user_id, 'gender' AS dimension, time, max(gender)::VARCHAR AS value FROM seen WHERE gender IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT user_id, 'age', time, max(age)::VARCHAR FROM seen WHERE age IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT user_id, 'country', time, max(country) FROM seen WHERE country IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT user_id, 'os', time, max(os) FROM seen WHERE os IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT user_id, 'source', time, max(source) FROM seen WHERE source IS NOT NULL GROUP BY ALL
), runs AS (
    SELECT * FROM observed
    QUALIFY value IS DISTINCT FROM lag(value) OVER (PARTITION BY user_id, dimension ORDER BY time)
)
SELECT user_id, dimension, value AS dimension_value, time AS valid_from,
       lead(time) OVER (PARTITION BY user_id, dimension ORDER BY time) AS valid_to
FROM runs
