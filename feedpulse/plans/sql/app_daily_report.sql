-- The app report row for the latest day: KPIs, audience counts and text.
WITH k AS (@app_kpis@), a AS (@audience_composition@)
SELECT k.day, dau, views, likes, messages, ctr, views_per_user, likes_per_user, messages_per_user,
       users_android, users_ios, users_organic, users_ads, users_with_messages, users_feed_only,
       concat_ws(chr(10),
         'App report for ' || CAST(k.day AS VARCHAR),
         'DAU: ' || CAST(dau AS VARCHAR), 'Views: ' || CAST(views AS VARCHAR),
         'Likes: ' || CAST(likes AS VARCHAR),
         'CTR: ' || coalesce(printf('%.2f', round_even(ctr * 100, 0) / 100), 'n/a'),
         'Messages: ' || CAST(messages AS VARCHAR),
         'Views per user: ' || coalesce(printf('%.2f', round_even(views_per_user * 100, 0) / 100), 'n/a'),
         'Likes per user: ' || coalesce(printf('%.2f', round_even(likes_per_user * 100, 0) / 100), 'n/a'),
         'Messages per user: ' || coalesce(printf('%.2f', round_even(messages_per_user * 100, 0) / 100), 'n/a'),
         'Android: ' || CAST(users_android AS VARCHAR), 'iOS: ' || CAST(users_ios AS VARCHAR),
         'Organic: ' || CAST(users_organic AS VARCHAR), 'Ads: ' || CAST(users_ads AS VARCHAR),
         'Feed and messages: ' || CAST(users_with_messages AS VARCHAR),
         'Feed only: ' || CAST(users_feed_only AS VARCHAR)) AS message
FROM k JOIN a ON k.day = a.day
