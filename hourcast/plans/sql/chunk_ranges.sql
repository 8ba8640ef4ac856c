-- 7-day windows over the 300 days before 2025-12-31, numbered from 1.
WITH s AS (SELECT DISTINCT station_id FROM locations WHERE station_id IS NOT NULL),
b AS (SELECT TIMESTAMPTZ '2025-12-31 00:00:00+00' AS e, TIMESTAMPTZ '2025-12-31 00:00:00+00' - INTERVAL 300 DAY AS st)
SELECT station_id, CAST(n AS INTEGER) AS chunk_no,
       st + INTERVAL 7 DAY * (n - 1) AS chunk_start,
       least(st + INTERVAL 7 DAY * n, e) AS chunk_end
FROM s, b, range(1, 44) AS r(n)
WHERE st + INTERVAL 7 DAY * (n - 1) < e
