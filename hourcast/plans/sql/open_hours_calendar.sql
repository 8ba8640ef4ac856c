-- Kitchen open 7-22, counter open 10-21, local hours 2025-01-01 .. 2025-12-31.
SELECT l.location, t AS times, hour(t) BETWEEN 7 AND 22 AS k_open, hour(t) BETWEEN 10 AND 21 AS g_open
FROM locations l,
     unnest(range(TIMESTAMP '2025-01-01 00:00:00', TIMESTAMP '2025-12-31 01:00:00', INTERVAL 1 HOUR)) AS r(t)
