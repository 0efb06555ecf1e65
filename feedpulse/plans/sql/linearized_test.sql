-- Welch tests of user CTR and of control-linearized likes, arm 1 against arm 2 (control 1).
WITH u AS (@user_ctr@), l AS (@linearized_control@), moments AS (
  SELECT 'ctr' AS metric,
         CAST(count(ctr) FILTER (WHERE exp_group = 1) AS BIGINT) AS n_a,
         CAST(count(ctr) FILTER (WHERE exp_group = 2) AS BIGINT) AS n_b,
         avg(ctr) FILTER (WHERE exp_group = 1) AS mean_a, avg(ctr) FILTER (WHERE exp_group = 2) AS mean_b,
         var_samp(ctr) FILTER (WHERE exp_group = 1) AS var_a, var_samp(ctr) FILTER (WHERE exp_group = 2) AS var_b
  FROM u
  UNION ALL
  SELECT 'linearized_likes',
         CAST(count(linearized_likes) FILTER (WHERE exp_group = 1) AS BIGINT),
         CAST(count(linearized_likes) FILTER (WHERE exp_group = 2) AS BIGINT),
         avg(linearized_likes) FILTER (WHERE exp_group = 1), avg(linearized_likes) FILTER (WHERE exp_group = 2),
         var_samp(linearized_likes) FILTER (WHERE exp_group = 1),
         var_samp(linearized_likes) FILTER (WHERE exp_group = 2)
  FROM l)
@welch_from_moments@
