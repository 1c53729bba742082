-- The enrollment table, completed for all customers.
WITH providers AS (SELECT *, true AS to_fill FROM enrollment)
SELECT * FROM {{completed_providers}}
