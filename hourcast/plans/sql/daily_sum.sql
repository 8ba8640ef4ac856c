-- Hourly units (default pattern) summed per shop and Helsinki date.
WITH details AS (
  SELECT DISTINCT line_id, sale_time, location,
         CASE WHEN isnan(price) THEN NULL ELSE price END AS price, product, payment, staff_no
  FROM receipts
  WHERE contains(export_file, 'Details') AND regexp_matches(location, 'JA')
), parsed AS (
  SELECT trim(location) AS location, price,
         CASE WHEN regexp_full_match(trim(sale_time), '\d{1,2}/\d{1,2}/\d{4}, \d{1,2}:\d{2}:\d{2} (AM|PM)')
              THEN try_strptime(trim(sale_time), '%m/%d/%Y, %I:%M:%S %p') END AS lt
  FROM details
), utc AS (
  SELECT location, price,
         CASE
           WHEN lt >= TIMESTAMP '2025-10-26 03:00:00' AND lt < TIMESTAMP '2025-10-26 04:00:00' THEN NULL
           WHEN lt >= TIMESTAMP '2025-03-30 03:00:00' AND lt < TIMESTAMP '2025-03-30 04:00:00' THEN TIMESTAMP '2025-03-30 01:00:00'
           WHEN lt >= TIMESTAMP '2025-03-30 04:00:00' AND lt < TIMESTAMP '2025-10-26 04:00:00' THEN lt - INTERVAL 3 HOUR
           ELSE lt - INTERVAL 2 HOUR
         END AS u
  FROM parsed WHERE lt IS NOT NULL AND location IS NOT NULL AND location <> ''
), units AS (
  SELECT location, date_trunc('hour', u + to_minutes(3 * k)) AS h
  FROM utc, range(0, 10) AS r(k)
  WHERE u IS NOT NULL AND (k = 0 OR coalesce(price > 10 * k + 5, false))
), counts AS (SELECT location, h, count(*) AS n FROM units GROUP BY ALL),
spans AS (SELECT location, min(h) AS lo, max(h) AS hi FROM counts GROUP BY ALL),
spine AS (SELECT location, unnest(range(lo, hi + INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS h FROM spans),
hourly AS (SELECT s.location, timezone('UTC', s.h) AS times, coalesce(c.n, 0) AS sales FROM spine s LEFT JOIN counts c USING (location, h))
SELECT location, CAST(timezone('Europe/Helsinki', times) AS DATE) AS date, CAST(sum(sales) AS BIGINT) AS sales
FROM hourly GROUP BY ALL
