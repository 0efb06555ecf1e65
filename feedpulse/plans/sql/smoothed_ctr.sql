-- CTR smoothed toward the own arm's CTR with strength 5.
WITH u AS (@user_ctr@), g AS (@global_ctr@)
SELECT u.exp_group, u.user_id, u.likes, u.views,
       (u.likes + 5 * g.ctr) / (u.views + 5) AS smoothed_ctr
FROM u JOIN g ON u.exp_group = g.exp_group
