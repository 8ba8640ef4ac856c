-- Rows whose raw location contains 'JA'.
SELECT * FROM receipts WHERE regexp_matches(location, 'JA')
