-- Claims with their decoded documents.
WITH encoded AS (SELECT * FROM pre_billing)
SELECT * FROM {{decoded_rows}}
