-- Feed rows with a user and an exact 'view' or 'like' action, each distinct row once.
SELECT DISTINCT time, user_id, post_id, action, gender, age, country, os, source, exp_group
FROM feed_actions
WHERE user_id IS NOT NULL AND action IN ('view', 'like')
