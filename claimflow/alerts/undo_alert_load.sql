-- The alerts that were not stored on the run date.
SELECT * FROM alerts WHERE created_at::DATE IS DISTINCT FROM DATE '2022-01-21'
