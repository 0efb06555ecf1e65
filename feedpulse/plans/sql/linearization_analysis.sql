-- User-CTR and control-linearized-likes Welch tests for experiments 102 and 103.
SELECT experiment_id, CASE method WHEN 'welch_ctr' THEN 'ctr' ELSE 'linearized_likes' END AS metric,
       n_a, n_b, mean_a, mean_b, t, df, p_value
FROM (@experiment_tests@) t
WHERE experiment_id IN (102, 103) AND method IN ('welch_ctr', 'welch_linearized_likes')
