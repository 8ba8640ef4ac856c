-- Construction work: ISO weekday 1-4, hour 9-17, month 8-11, local hours 2025-01-01 .. 2025-11-15.
SELECT l.location, t AS times,
       isodow(t) BETWEEN 1 AND 4 AND hour(t) BETWEEN 9 AND 17 AND month(t) BETWEEN 8 AND 11 AS const
FROM locations l,
     unnest(range(TIMESTAMP '2025-01-01 00:00:00', TIMESTAMP '2025-11-15 01:00:00', INTERVAL 1 HOUR)) AS r(t)
