-- UTC instant of each shop-calendar wall clock; repeated autumn hour NULL, skipped spring hour forward.
WITH t AS (SELECT DISTINCT times AS lt FROM shop_calendar)
SELECT lt AS local_time,
       timezone('UTC', CASE
         WHEN lt >= TIMESTAMP '2025-10-26 03:00:00' AND lt < TIMESTAMP '2025-10-26 04:00:00' THEN NULL
         WHEN lt >= TIMESTAMP '2025-03-30 03:00:00' AND lt < TIMESTAMP '2025-03-30 04:00:00' THEN TIMESTAMP '2025-03-30 01:00:00'
         WHEN lt >= TIMESTAMP '2025-03-30 04:00:00' AND lt < TIMESTAMP '2025-10-26 04:00:00' THEN lt - INTERVAL 3 HOUR
         ELSE lt - INTERVAL 2 HOUR END) AS utc_time
FROM t
