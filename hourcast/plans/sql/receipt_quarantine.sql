-- Details rows that cannot become a sale, with the first failing reason.
WITH r AS (
  SELECT line_id, export_file, sale_time, location,
         CASE WHEN regexp_full_match(trim(sale_time), '\d{1,2}/\d{1,2}/\d{4}, \d{1,2}:\d{2}:\d{2} (AM|PM)')
              THEN try_strptime(trim(sale_time), '%m/%d/%Y, %I:%M:%S %p') END AS lt
  FROM receipts WHERE contains(export_file, 'Details')
)
SELECT line_id, export_file, sale_time, location,
       CASE WHEN sale_time IS NULL OR trim(sale_time) = '' THEN 'missing_time'
            WHEN lt IS NULL THEN 'bad_time'
            ELSE 'missing_location' END AS reason
FROM r
WHERE sale_time IS NULL OR trim(sale_time) = '' OR lt IS NULL OR location IS NULL OR trim(location) = ''
