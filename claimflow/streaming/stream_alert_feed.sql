-- The alerts table once all feed files have arrived.
SELECT * FROM {{refreshed_alerts}}
