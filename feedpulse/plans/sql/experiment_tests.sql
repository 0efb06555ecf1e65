-- Every standard test of every calendar experiment in long form
-- (experiment_id, method, n_a, n_b, mean_a, mean_b, t, df, statistic, p_value).
WITH units AS (
  SELECT c.experiment_id, f.exp_group, f.user_id,
         count(*) FILTER (WHERE f.action = 'like') AS likes, count(*) FILTER (WHERE f.action = 'view') AS views
  FROM feed_actions f JOIN experiments c
    ON CAST(timezone('UTC', f.time) AS DATE) BETWEEN c.start_date AND c.end_date
   AND (f.exp_group = c.arm_a OR f.exp_group = c.arm_b OR f.exp_group = c.control_arm)
  WHERE f.user_id IS NOT NULL AND f.exp_group IS NOT NULL
  GROUP BY 1, 2, 3
), u AS (
  SELECT u.*, CASE WHEN u.views > 0 THEN u.likes::DOUBLE / u.views END AS ctr, c.arm_a, c.arm_b, c.control_arm
  FROM units u JOIN experiments c ON u.experiment_id = c.experiment_id
), tested AS (SELECT * FROM u WHERE exp_group = arm_a OR exp_group = arm_b),
arm_ctr AS (SELECT experiment_id, exp_group, CASE WHEN sum(views) > 0 THEN sum(likes)::DOUBLE / sum(views) END AS g
            FROM tested GROUP BY 1, 2),
smooth AS (SELECT t.*, (t.likes + 5 * a.g) / (t.views + 5) AS smoothed_ctr
           FROM tested t JOIN arm_ctr a ON t.experiment_id = a.experiment_id AND t.exp_group = a.exp_group),
hash_input AS (SELECT * FROM tested),
hashed AS (@xxh64_buckets@),
buckets AS (SELECT experiment_id, exp_group, any_value(arm_a) AS arm_a, any_value(arm_b) AS arm_b,
                   CASE WHEN sum(views) > 0 THEN sum(likes)::DOUBLE / sum(views) END AS bucket_ctr
            FROM hashed GROUP BY experiment_id, exp_group, bucket),
control_ctr AS (SELECT experiment_id, CASE WHEN sum(views) > 0 THEN sum(likes)::DOUBLE / sum(views) END AS g
                FROM u WHERE exp_group = control_arm GROUP BY 1),
lin AS (SELECT t.*, t.likes - c.g * t.views AS linearized_likes
        FROM tested t JOIN control_ctr c ON t.experiment_id = c.experiment_id),
vals AS (
  SELECT experiment_id, 'ctr' AS m, exp_group, arm_a, arm_b, ctr AS v FROM tested
  UNION ALL SELECT experiment_id, 'smoothed_ctr', exp_group, arm_a, arm_b, smoothed_ctr FROM smooth
  UNION ALL SELECT experiment_id, 'bucket_ctr', exp_group, arm_a, arm_b, bucket_ctr FROM buckets
  UNION ALL SELECT experiment_id, 'linearized_likes', exp_group, arm_a, arm_b, linearized_likes FROM lin
),
moments AS (
  SELECT experiment_id, m,
         CAST(count(v) FILTER (WHERE exp_group = arm_a) AS BIGINT) AS n_a,
         CAST(count(v) FILTER (WHERE exp_group = arm_b) AS BIGINT) AS n_b,
         avg(v) FILTER (WHERE exp_group = arm_a) AS mean_a, avg(v) FILTER (WHERE exp_group = arm_b) AS mean_b,
         var_samp(v) FILTER (WHERE exp_group = arm_a) AS var_a, var_samp(v) FILTER (WHERE exp_group = arm_b) AS var_b
  FROM vals GROUP BY experiment_id, m),
welch AS (@welch_from_moments@),
counts AS (
  SELECT experiment_id, m, v, count(*) FILTER (WHERE exp_group = arm_a) AS c_a,
         count(*) FILTER (WHERE exp_group = arm_b) AS c_b
  FROM vals WHERE v IS NOT NULL GROUP BY experiment_id, m, v),
ranks AS (
  SELECT *, coalesce(sum(c_b) OVER (PARTITION BY experiment_id, m ORDER BY v
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below_b
  FROM counts),
pairs AS (
  SELECT experiment_id, m, sum(c_a) AS n_a, sum(c_b) AS n_b,
         sum(c_a * below_b)::DOUBLE AS a_greater, sum(c_a * (below_b + c_b / 2.0)) AS u_a,
         sum(pow((c_a + c_b)::DOUBLE, 3) - (c_a + c_b)) AS tie_term
  FROM ranks GROUP BY 1, 2),
mw AS (
  SELECT experiment_id, m, n_a, n_b, u_a,
         CASE WHEN z IS NULL THEN NULL WHEN z <= 0 THEN 1.0 ELSE (
           SELECT least(1.0, 2 * sum(wt * fx) / 6000.0) FROM (
             SELECT CASE WHEN i = 0 OR i = 2000 THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END AS wt,
                    CASE WHEN i = 2000 THEN 0.0 ELSE
                      exp(-pow(q.z + (i / 2000.0) / (1 - i / 2000.0), 2) / 2) / sqrt(2 * pi())
                      / pow(1 - i / 2000.0, 2) END AS fx
             FROM range(0, 2001) r(i)) s) END AS p_value
  FROM (SELECT *, CASE WHEN n_a > 0 AND n_b > 0 AND var > 0
                       THEN (abs(u_a - n_a * n_b / 2.0) - 0.5) / sqrt(var) END AS z
        FROM (SELECT *, n_a::DOUBLE * n_b / 12.0 * ((n_a + n_b) + 1 - tie_term / ((n_a + n_b)::DOUBLE * (n_a + n_b - 1))) AS var
              FROM pairs) p0) q)
SELECT experiment_id, 'welch_' || m AS method, n_a, n_b, mean_a, mean_b, t, df, t AS statistic, p_value FROM welch
UNION ALL
SELECT experiment_id, 'superiority_' || m, CAST(n_a AS BIGINT), CAST(n_b AS BIGINT), NULL, NULL, NULL, NULL,
       CASE WHEN n_a * n_b > 0 THEN a_greater / (n_a::DOUBLE * n_b) END, NULL
FROM pairs WHERE m IN ('ctr', 'smoothed_ctr')
UNION ALL
SELECT experiment_id, 'mann_whitney_' || m, CAST(n_a AS BIGINT), CAST(n_b AS BIGINT), NULL, NULL, NULL, NULL, u_a,
       p_value
FROM mw WHERE m = 'bucket_ctr'
