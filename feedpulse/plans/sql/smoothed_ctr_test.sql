-- Welch t-test of smoothed CTR, arm 1 against arm 2.
WITH u AS (@smoothed_ctr@), moments AS (
  SELECT CAST(count(smoothed_ctr) FILTER (WHERE exp_group = 1) AS BIGINT) AS n_a,
         CAST(count(smoothed_ctr) FILTER (WHERE exp_group = 2) AS BIGINT) AS n_b,
         avg(smoothed_ctr) FILTER (WHERE exp_group = 1) AS mean_a,
         avg(smoothed_ctr) FILTER (WHERE exp_group = 2) AS mean_b,
         var_samp(smoothed_ctr) FILTER (WHERE exp_group = 1) AS var_a,
         var_samp(smoothed_ctr) FILTER (WHERE exp_group = 2) AS var_b
  FROM u)
@welch_from_moments@
