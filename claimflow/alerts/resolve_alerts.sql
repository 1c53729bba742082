-- All alerts after closing those billed again, then those listed as resolved.
WITH assessed AS (
    SELECT a.*, bill_date,
        CASE WHEN processed IS NOT FALSE THEN NULL
             WHEN bill_date >= effective_date THEN 'rebilled'
             WHEN a.pm_sk IN (SELECT key FROM {{key_lists}} WHERE folder = 'resolved') THEN 'listed'
        END AS closed_by
    FROM alerts a LEFT JOIN {{latest_bills}} b ON a.pm_sk = b.pm_sk
)
SELECT pm_sk, src_sk, pat_acct, note, code, effective_date,
    if(closed_by IS NULL, processed, true) AS processed,
    CASE closed_by WHEN 'rebilled' THEN bill_date::TIMESTAMP WHEN 'listed' THEN TIMESTAMP '2022-01-21'
        ELSE processed_at END AS processed_at,
    closed_by
FROM assessed
