-- The five alert metrics in long form (metric, ts, value) from the whole bucket tables.
WITH fb AS (@feed_buckets_whole@), mb AS (@message_buckets_whole@)
SELECT 'feed_users' AS metric, ts, feed_users::DOUBLE AS value FROM fb
UNION ALL SELECT 'views', ts, views::DOUBLE FROM fb
UNION ALL SELECT 'likes', ts, likes::DOUBLE FROM fb
UNION ALL SELECT 'message_users', ts, message_users::DOUBLE FROM mb
UNION ALL SELECT 'messages', ts, messages::DOUBLE FROM mb
