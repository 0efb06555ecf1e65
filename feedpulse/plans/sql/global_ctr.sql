-- Each arm's total likes over total views, 2025-03-10..16.
SELECT exp_group, likes, views, CASE WHEN views > 0 THEN likes::DOUBLE / views END AS ctr
FROM (SELECT exp_group, CAST(sum(likes) AS BIGINT) AS likes, CAST(sum(views) AS BIGINT) AS views
      FROM (@user_ctr@) u GROUP BY exp_group) g
