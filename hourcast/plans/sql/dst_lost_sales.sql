-- Clean rows per shop, rows in the repeated autumn hour and rows in the skipped spring hour.
WITH d AS (
  SELECT DISTINCT line_id, sale_time, location, CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
         product, payment, staff_no
  FROM receipts WHERE contains(export_file, 'Details')
), p AS (
  SELECT trim(location) AS location,
         CASE WHEN regexp_full_match(trim(sale_time), '\d{1,2}/\d{1,2}/\d{4}, \d{1,2}:\d{2}:\d{2} (AM|PM)')
              THEN try_strptime(trim(sale_time), '%m/%d/%Y, %I:%M:%S %p') END AS lt
  FROM d
)
SELECT location, count(*) AS clean_rows,
       count(*) FILTER (WHERE lt >= TIMESTAMP '2025-10-26 03:00:00' AND lt < TIMESTAMP '2025-10-26 04:00:00') AS lost_rows,
       count(*) FILTER (WHERE lt >= TIMESTAMP '2025-03-30 03:00:00' AND lt < TIMESTAMP '2025-03-30 04:00:00') AS shifted_rows
FROM p WHERE lt IS NOT NULL AND location IS NOT NULL AND location <> ''
GROUP BY location
