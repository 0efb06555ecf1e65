-- The app report text for the latest day.
SELECT day, message FROM (@app_daily_report@) r
