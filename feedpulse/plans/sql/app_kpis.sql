-- The app KPIs of the latest day of the week.
WITH d AS (@app_kpis_daily@)
SELECT * FROM d WHERE day = (SELECT max(day) FROM d)
