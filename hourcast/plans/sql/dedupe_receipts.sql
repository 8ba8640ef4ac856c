-- Distinct content rows of Details exports; NaN price as NULL.
SELECT DISTINCT line_id, sale_time, location,
       CASE WHEN isnan(price) THEN NULL ELSE price END AS price, product, payment, staff_no
FROM receipts
WHERE contains(export_file, 'Details')
