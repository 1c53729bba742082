-- Per claim, its number of sends and the greatest customer, account and date among them.
SELECT pm_sk, max(cust_id) AS cust_id, max(pat_acct) AS pat_acct,
    max(created_at::DATE) AS bill_date, count(*) AS sends
FROM billing GROUP BY ALL
