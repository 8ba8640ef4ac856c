-- UTC hour, month, ISO week, ISO weekday and date of each promotion hour.
WITH t AS (SELECT DISTINCT times, timezone('UTC', times) AS u FROM promo_hours)
SELECT times, CAST(hour(u) AS INTEGER) AS hour, CAST(month(u) AS INTEGER) AS month,
       CAST(weekofyear(u) AS INTEGER) AS iso_week, CAST(isodow(u) AS INTEGER) AS weekday,
       CAST(u AS DATE) AS date
FROM t
