-- The open alerts of listed, billed claims, closed on the day of the latest bill.
SELECT a.pm_sk, src_sk, a.pat_acct, note, code, effective_date,
    true AS processed, bill_date::TIMESTAMP AS processed_at
FROM alerts a JOIN {{latest_bills}} b ON a.pm_sk = b.pm_sk
WHERE NOT a.processed AND a.pm_sk IN (SELECT key FROM {{key_lists}} WHERE folder = 'resolved')
