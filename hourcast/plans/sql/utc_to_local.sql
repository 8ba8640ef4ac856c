-- Helsinki wall clock and date of each promotion hour.
WITH t AS (SELECT DISTINCT times FROM promo_hours)
SELECT times AS utc_time, timezone('Europe/Helsinki', times) AS local_time,
       CAST(timezone('Europe/Helsinki', times) AS DATE) AS local_date
FROM t
