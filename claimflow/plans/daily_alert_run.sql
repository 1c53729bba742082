-- The aging report after the feed is loaded and rebilled alerts are closed.
WITH reported_alerts AS {{refreshed_alerts}}
SELECT * FROM {{aging_report}}
