-- Welch's t-test over a CTE named moments (keys..., n_a, n_b, mean_a, mean_b, var_a, var_b).
-- The two-sided p-value integrates the Student-t density over the tail beyond |t|
-- (Simpson's rule, 2000 panels, substituting x = |t| + s / (1 - s)).
SELECT * EXCLUDE (var_a, var_b, va, vb, ok),
       CASE WHEN t IS NOT NULL THEN (
         SELECT least(1.0, 2 * sum(wt * fx) / 6000.0) FROM (
           SELECT CASE WHEN i = 0 OR i = 2000 THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END AS wt,
                  CASE WHEN i = 2000 THEN 0.0 ELSE
                    exp(lgamma((w.df + 1) / 2) - lgamma(w.df / 2)) / sqrt(w.df * pi())
                    * pow(1 + pow(abs(w.t) + (i / 2000.0) / (1 - i / 2000.0), 2) / w.df, -(w.df + 1) / 2)
                    / pow(1 - i / 2000.0, 2) END AS fx
           FROM range(0, 2001) r(i)) s) END AS p_value
FROM (
  SELECT *,
         CASE WHEN ok THEN (mean_a - mean_b) / sqrt(va + vb) END AS t,
         CASE WHEN ok THEN pow(va + vb, 2) / (pow(va, 2) / (n_a - 1) + pow(vb, 2) / (n_b - 1)) END AS df
  FROM (SELECT *, var_a / n_a AS va, var_b / n_b AS vb,
               coalesce(n_a >= 2 AND n_b >= 2 AND (var_a > 0 OR var_b > 0), false) AS ok
        FROM moments) m0
) w
