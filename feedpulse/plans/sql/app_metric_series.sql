-- App chart data in long form.
WITH k AS (@app_kpis_daily@)
SELECT * FROM (
  SELECT day, 'dau' AS metric, dau::DOUBLE AS value FROM k
  UNION ALL SELECT day, 'views', views::DOUBLE FROM k
  UNION ALL SELECT day, 'likes', likes::DOUBLE FROM k
  UNION ALL SELECT day, 'ctr', ctr FROM k
  UNION ALL SELECT day, 'views_per_user', views_per_user FROM k
  UNION ALL SELECT day, 'likes_per_user', likes_per_user FROM k
) s WHERE value IS NOT NULL
