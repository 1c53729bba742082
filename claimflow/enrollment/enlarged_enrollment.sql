-- The enrollment table with the enclosing statement's "roster" appended, completed for its customers.
WITH providers AS (
    SELECT *, false AS added, cust_id IN (SELECT cust_id FROM roster) AS to_fill FROM enrollment
    UNION ALL BY NAME
    SELECT * EXCLUDE (file_name), true AS added, true AS to_fill FROM roster
)
SELECT * FROM {{completed_providers}}
