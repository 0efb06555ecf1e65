-- Mann-Whitney U with tie and continuity corrections over a CTE named ranks; the normal tail is
-- integrated numerically (Simpson's rule, 2000 panels, x = z + s / (1 - s)).
SELECT n_a, n_b, u_a,
       CASE WHEN z IS NULL THEN NULL WHEN z <= 0 THEN 1.0 ELSE (
         SELECT least(1.0, 2 * sum(wt * fx) / 6000.0) FROM (
           SELECT CASE WHEN i = 0 OR i = 2000 THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END AS wt,
                  CASE WHEN i = 2000 THEN 0.0 ELSE
                    exp(-pow(q.z + (i / 2000.0) / (1 - i / 2000.0), 2) / 2) / sqrt(2 * pi())
                    / pow(1 - i / 2000.0, 2) END AS fx
           FROM range(0, 2001) r(i)) s) END AS p_value
FROM (
  SELECT n_a, n_b, u_a,
         CASE WHEN n_a > 0 AND n_b > 0 AND sigma > 0 THEN (abs(u_a - n_a * n_b / 2.0) - 0.5) / sigma END AS z
  FROM (
    SELECT CAST(sum(c_a) AS BIGINT) AS n_a, CAST(sum(c_b) AS BIGINT) AS n_b,
           coalesce(sum(c_a * (below_b + c_b / 2.0)), 0.0) AS u_a,
           sqrt(sum(c_a)::DOUBLE * sum(c_b) / 12.0 * ((sum(c_a) + sum(c_b)) + 1
                - sum(pow((c_a + c_b)::DOUBLE, 3) - (c_a + c_b))
                  / ((sum(c_a) + sum(c_b))::DOUBLE * ((sum(c_a) + sum(c_b)) - 1)))) AS sigma
    FROM ranks) t
) q
