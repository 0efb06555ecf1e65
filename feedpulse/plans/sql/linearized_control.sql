-- Likes of arms 1 and 2 linearized with the CTR of control arm 1.
WITH u AS (@user_ctr@), g AS (@global_ctr@)
SELECT u.exp_group, u.user_id, u.likes, u.views,
       u.likes - (SELECT ctr FROM g WHERE exp_group = 1) * u.views AS linearized_likes
FROM u WHERE u.exp_group IN (1, 2)
