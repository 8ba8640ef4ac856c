-- Shop calendar rows without NULLs.
SELECT * FROM shop_calendar
WHERE location IS NOT NULL AND times IS NOT NULL AND const IS NOT NULL AND k_open IS NOT NULL AND g_open IS NOT NULL
