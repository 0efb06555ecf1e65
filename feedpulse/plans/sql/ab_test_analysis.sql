-- The A/B analysis of experiment 102: raw, smoothed and bucket CTR comparisons.
SELECT experiment_id, method, n_a, n_b, statistic, p_value
FROM (@experiment_tests@) t
WHERE experiment_id = 102
  AND method IN ('welch_ctr', 'superiority_ctr', 'welch_smoothed_ctr', 'superiority_smoothed_ctr',
                 'welch_bucket_ctr', 'mann_whitney_bucket_ctr')
