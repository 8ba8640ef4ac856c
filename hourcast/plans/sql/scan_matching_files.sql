-- Rows of files whose name contains 'Details'.
SELECT * FROM receipts WHERE contains(export_file, 'Details')
