-- The 2025-03-28 cube: gender, os and age slices stacked.
SELECT * FROM (@cube_by_gender@)
UNION ALL SELECT * FROM (@cube_by_os@)
UNION ALL SELECT * FROM (@cube_by_age@)
