-- Per stored cube day: number of dimensions, whether their totals agree, and the spread per measure.
WITH t AS (
  SELECT event_date, dimension, sum(views) AS views, sum(likes) AS likes, sum(messages_sent) AS messages_sent,
         sum(users_sent) AS users_sent, sum(messages_received) AS messages_received,
         sum(users_received) AS users_received
  FROM cube_history GROUP BY event_date, dimension
), s AS (
  SELECT event_date, CAST(count(*) AS BIGINT) AS dimensions,
         CAST(max(views) - min(views) AS BIGINT) AS views_spread,
         CAST(max(likes) - min(likes) AS BIGINT) AS likes_spread,
         CAST(max(messages_sent) - min(messages_sent) AS BIGINT) AS messages_sent_spread,
         CAST(max(users_sent) - min(users_sent) AS BIGINT) AS users_sent_spread,
         CAST(max(messages_received) - min(messages_received) AS BIGINT) AS messages_received_spread,
         CAST(max(users_received) - min(users_received) AS BIGINT) AS users_received_spread
  FROM t GROUP BY event_date
)
SELECT event_date, dimensions,
       views_spread = 0 AND likes_spread = 0 AND messages_sent_spread = 0 AND users_sent_spread = 0
         AND messages_received_spread = 0 AND users_received_spread = 0 AS equal_totals,
       views_spread, likes_spread, messages_sent_spread, users_sent_spread, messages_received_spread,
       users_received_spread
FROM s
