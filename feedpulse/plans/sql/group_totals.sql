-- Each user row with its arm's total likes and views.
WITH u AS (@user_ctr@)
SELECT exp_group, user_id, likes, views, ctr,
       CAST(sum(likes) OVER (PARTITION BY exp_group) AS BIGINT) AS arm_likes,
       CAST(sum(views) OVER (PARTITION BY exp_group) AS BIGINT) AS arm_views
FROM u
