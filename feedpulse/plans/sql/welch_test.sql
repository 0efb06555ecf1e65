-- Welch t-test of user CTR, arm 1 against arm 2, 2025-03-10..16.
WITH u AS (@user_ctr@), moments AS (
  SELECT CAST(count(ctr) FILTER (WHERE exp_group = 1) AS BIGINT) AS n_a,
         CAST(count(ctr) FILTER (WHERE exp_group = 2) AS BIGINT) AS n_b,
         avg(ctr) FILTER (WHERE exp_group = 1) AS mean_a, avg(ctr) FILTER (WHERE exp_group = 2) AS mean_b,
         var_samp(ctr) FILTER (WHERE exp_group = 1) AS var_a, var_samp(ctr) FILTER (WHERE exp_group = 2) AS var_b
  FROM u)
@welch_from_moments@
