-- Welch tests of user CTR per experiment and audience segment, with Holm's correction.
WITH r AS (
  SELECT e.experiment_id, f.exp_group = e.arm_a AS in_a, f.*
  FROM feed_actions f JOIN experiments e
    ON f.exp_group IN (e.arm_a, e.arm_b) AND CAST(f.time AS DATE) BETWEEN e.start_date AND e.end_date
  WHERE f.user_id IS NOT NULL
), u AS (
  SELECT experiment_id, in_a, user_id, count(*) FILTER (WHERE action = 'like') / count(*) FILTER (WHERE action = 'view') AS ctr,
         max({'t': time, 'v': gender}) FILTER (WHERE gender IS NOT NULL).v::VARCHAR AS gender,
         max({'t': time, 'v': age}) FILTER (WHERE age IS NOT NULL).v::VARCHAR AS age,
         max({'t': time, 'v': country}) FILTER (WHERE country IS NOT NULL).v AS country,
         max({'t': time, 'v': os}) FILTER (WHERE os IS NOT NULL).v AS os,
         max({'t': time, 'v': source}) FILTER (WHERE source IS NOT NULL).v AS source
  FROM r GROUP BY ALL HAVING count(*) FILTER (WHERE action = 'view') > 0
), s AS (
  SELECT experiment_id, in_a, ctr, unnest(['gender', 'age', 'country', 'os', 'source']) AS dimension,
         unnest([gender, age, country, os, source]) AS dimension_value FROM u
), moments AS (
  SELECT experiment_id, dimension, dimension_value,
         CAST(count(*) FILTER (WHERE in_a) AS BIGINT) AS n_a, CAST(count(*) FILTER (WHERE NOT in_a) AS BIGINT) AS n_b,
         avg(ctr) FILTER (WHERE in_a) AS mean_a, avg(ctr) FILTER (WHERE NOT in_a) AS mean_b,
         CASE WHEN min(ctr) FILTER (WHERE in_a) = max(ctr) FILTER (WHERE in_a) AND count(*) FILTER (WHERE in_a) > 1 THEN 0 ELSE var_samp(ctr) FILTER (WHERE in_a) END AS var_a,
         CASE WHEN min(ctr) FILTER (WHERE NOT in_a) = max(ctr) FILTER (WHERE NOT in_a) AND count(*) FILTER (WHERE NOT in_a) > 1 THEN 0 ELSE var_samp(ctr) FILTER (WHERE NOT in_a) END AS var_b
  FROM s GROUP BY ALL
), tests AS (
  -- Segments of a few users have few degrees of freedom, for which the area around zero is easier to integrate than the tails.
  SELECT * REPLACE (CASE WHEN t IS NOT NULL THEN greatest(0, 1 - 2 * exp(lgamma((df + 1) / 2) - lgamma(df / 2)) / sqrt(pi()) * (
           SELECT sum(CASE WHEN i = 0 OR i = 2000 THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END * pow(cos(i / 2000.0 * atan(abs(w.t) / sqrt(w.df))), w.df - 1))
           FROM range(0, 2001) r(i)) * atan(abs(t) / sqrt(df)) / 6000) END AS p_value)
  FROM (@welch_from_moments@) w
), ranked AS (
  SELECT *, (count(p_value) OVER (PARTITION BY experiment_id) - row_number() OVER (PARTITION BY experiment_id ORDER BY p_value NULLS LAST) + 1) * p_value AS scaled
  FROM tests
)
SELECT experiment_id, dimension, dimension_value, n_a, n_b, mean_a, mean_b, t, p_value,
       CASE WHEN p_value IS NOT NULL THEN least(1.0, max(scaled) OVER (PARTITION BY experiment_id ORDER BY p_value, scaled DESC)) END AS p_adjusted
FROM ranked
