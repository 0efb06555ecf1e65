-- The cube table after loading 2025-03-28: stored rows of other days unchanged, plus that day's cube.
SELECT * FROM cube_history WHERE event_date <> DATE '2025-03-28'
UNION ALL
SELECT * FROM (@daily_cube@) d
