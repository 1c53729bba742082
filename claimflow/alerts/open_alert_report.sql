-- The aging report of the alerts table as it is.
WITH reported_alerts AS (SELECT * FROM alerts)
SELECT * FROM {{aging_report}}
