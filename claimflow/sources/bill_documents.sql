-- Incoming bills with their decoded documents.
WITH encoded AS (SELECT * FROM raw_bills)
SELECT * FROM {{decoded_rows}}
