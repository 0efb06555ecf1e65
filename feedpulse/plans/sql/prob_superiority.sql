-- Exact shares of (arm 1, arm 2) user pairs with higher, equal and lower CTR.
WITH tested AS (SELECT exp_group, ctr AS v FROM (@user_ctr@) u), ranks AS (@value_ranks@)
SELECT n_a, n_b,
       CASE WHEN n_a * n_b > 0 THEN a_greater / (n_a::DOUBLE * n_b) END AS p_a_greater,
       CASE WHEN n_a * n_b > 0 THEN ties / (n_a::DOUBLE * n_b) END AS p_tie,
       CASE WHEN n_a * n_b > 0 THEN (n_a::DOUBLE * n_b - a_greater - ties) / (n_a::DOUBLE * n_b) END AS p_b_greater
FROM (SELECT CAST(coalesce(sum(c_a), 0) AS BIGINT) AS n_a, CAST(coalesce(sum(c_b), 0) AS BIGINT) AS n_b,
             coalesce(sum(c_a * below_b), 0)::DOUBLE AS a_greater, coalesce(sum(c_a * c_b), 0)::DOUBLE AS ties
      FROM ranks) t
