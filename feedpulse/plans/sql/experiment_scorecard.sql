-- Standard tests for every experiment of the calendar, with its name and kind.
SELECT t.experiment_id, e.name, e.kind, t.method, t.n_a, t.n_b, t.statistic, t.p_value
FROM (@experiment_tests@) t JOIN experiments e ON t.experiment_id = e.experiment_id
WHERE t.method IN ('welch_ctr', 'welch_smoothed_ctr', 'welch_bucket_ctr', 'mann_whitney_bucket_ctr',
                   'welch_linearized_likes')
