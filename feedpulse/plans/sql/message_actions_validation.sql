-- Message rows with both sender and receiver, each distinct row once.
SELECT DISTINCT time, user_id, receiver_id, gender, age, country, os, source
FROM message_actions
WHERE user_id IS NOT NULL AND receiver_id IS NOT NULL
