-- Welch and Mann-Whitney tests of bucket CTR, arm 1 against arm 2.
WITH bc AS (@bucket_ctr@),
moments AS (
  SELECT CAST(count(bucket_ctr) FILTER (WHERE exp_group = 1) AS BIGINT) AS n_a,
         CAST(count(bucket_ctr) FILTER (WHERE exp_group = 2) AS BIGINT) AS n_b,
         avg(bucket_ctr) FILTER (WHERE exp_group = 1) AS mean_a, avg(bucket_ctr) FILTER (WHERE exp_group = 2) AS mean_b,
         var_samp(bucket_ctr) FILTER (WHERE exp_group = 1) AS var_a,
         var_samp(bucket_ctr) FILTER (WHERE exp_group = 2) AS var_b
  FROM bc),
welch AS (@welch_from_moments@),
tested AS (SELECT exp_group, bucket_ctr AS v FROM bc),
ranks AS (@value_ranks@),
mw AS (@mann_whitney_from_ranks@)
SELECT 'welch' AS method, n_a, n_b, t AS statistic, p_value FROM welch
UNION ALL SELECT 'mann_whitney', n_a, n_b, u_a, p_value FROM mw
