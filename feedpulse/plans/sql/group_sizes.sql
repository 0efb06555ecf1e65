-- Users per arm over 2025-03-10..16.
SELECT exp_group, CAST(count(*) AS BIGINT) AS users FROM (@user_ctr@) u GROUP BY exp_group
