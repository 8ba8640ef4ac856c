-- Missing numbers become -1.
SELECT line_id, export_file, exported_at, sale_time, location,
       CASE WHEN price IS NULL OR isnan(price) THEN -1.0 ELSE price END AS price,
       product, payment, coalesce(staff_no, -1) AS staff_no
FROM receipts
