-- Shop calendar flags as 0/1.
SELECT location, times, CAST(const AS INTEGER) AS const, CAST(k_open AS INTEGER) AS k_open,
       CAST(g_open AS INTEGER) AS g_open
FROM shop_calendar
