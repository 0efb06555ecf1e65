-- Likes linearized with the own arm's CTR.
WITH u AS (@user_ctr@), g AS (@global_ctr@)
SELECT u.exp_group, u.user_id, u.likes, u.views, u.likes - g.ctr * u.views AS linearized_likes
FROM u JOIN g ON u.exp_group = g.exp_group
