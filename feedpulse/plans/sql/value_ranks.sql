-- Per distinct value of a CTE named tested (exp_group, v) for arms 1 and 2: counts and b-values below.
SELECT v, c_a, c_b, coalesce(sum(c_b) OVER (ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below_b
FROM (SELECT v, count(*) FILTER (WHERE exp_group = 1) AS c_a, count(*) FILTER (WHERE exp_group = 2) AS c_b
      FROM tested WHERE v IS NOT NULL AND exp_group IN (1, 2) GROUP BY v) c
