-- The alerts table after the feed is loaded and rebilled alerts are closed.
SELECT a.* REPLACE (
    if(NOT a.processed AND bill_date >= effective_date, true, a.processed) AS processed,
    if(NOT a.processed AND bill_date >= effective_date, bill_date::TIMESTAMP, a.processed_at) AS processed_at
)
FROM {{ingest_alerts}} a LEFT JOIN {{latest_bills}} b ON b.pm_sk = a.pm_sk
