-- Distinct sender profiles over all history.
SELECT DISTINCT user_id, gender, age, os
FROM message_actions
WHERE user_id IS NOT NULL
