-- Feed chart data in long form: one row per (day, metric) with a value.
WITH k AS (@feed_kpis_daily@)
SELECT * FROM (
  SELECT event_date AS day, 'dau' AS metric, dau::DOUBLE AS value FROM k
  UNION ALL SELECT event_date, 'views', views::DOUBLE FROM k
  UNION ALL SELECT event_date, 'likes', likes::DOUBLE FROM k
  UNION ALL SELECT event_date, 'ctr', ctr FROM k
) s WHERE value IS NOT NULL
