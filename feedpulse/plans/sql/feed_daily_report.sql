-- The feed report row for yesterday (2025-03-28) with its text.
WITH k AS (@feed_kpis@)
SELECT event_date AS day, dau, views, likes, ctr,
       concat_ws(chr(10), 'Feed report for ' || CAST(event_date AS VARCHAR),
                 'DAU: ' || CAST(dau AS VARCHAR), 'Views: ' || CAST(views AS VARCHAR),
                 'Likes: ' || CAST(likes AS VARCHAR),
                 'CTR: ' || coalesce(printf('%.2f', round_even(ctr * 100, 0) / 100), 'n/a')) AS message
FROM k
