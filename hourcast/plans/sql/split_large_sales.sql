-- Unit rows of clean sales: unit 0 and every k in 1..9 with price > 10k + 5, 3k minutes later.
WITH d AS (
  SELECT DISTINCT line_id, sale_time, location, CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
         product, payment, staff_no
  FROM receipts WHERE contains(export_file, 'Details')
), p AS (
  SELECT line_id, trim(location) AS location, price,
         CASE WHEN regexp_full_match(trim(sale_time), '\d{1,2}/\d{1,2}/\d{4}, \d{1,2}:\d{2}:\d{2} (AM|PM)')
              THEN try_strptime(trim(sale_time), '%m/%d/%Y, %I:%M:%S %p') END AS lt
  FROM d
), u AS (
  SELECT line_id, location, price,
         CASE
           WHEN lt >= TIMESTAMP '2025-10-26 03:00:00' AND lt < TIMESTAMP '2025-10-26 04:00:00' THEN NULL
           WHEN lt >= TIMESTAMP '2025-03-30 03:00:00' AND lt < TIMESTAMP '2025-03-30 04:00:00' THEN TIMESTAMP '2025-03-30 01:00:00'
           WHEN lt >= TIMESTAMP '2025-03-30 04:00:00' AND lt < TIMESTAMP '2025-10-26 04:00:00' THEN lt - INTERVAL 3 HOUR
           ELSE lt - INTERVAL 2 HOUR
         END AS su
  FROM p WHERE lt IS NOT NULL AND location IS NOT NULL AND location <> ''
)
SELECT line_id, location, CAST(k AS INTEGER) AS unit_no, timezone('UTC', su + to_minutes(3 * k)) AS unit_utc
FROM u, range(0, 10) AS r(k)
WHERE su IS NOT NULL AND (k = 0 OR coalesce(price > 10 * k + 5, false))
