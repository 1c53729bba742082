-- Each account's furthest stage and open balance.
WITH incoming AS (
    SELECT cust_id, pat_acct, count(*) AS n, list(DISTINCT queue) AS queues FROM raw_bills GROUP BY ALL
), claimed AS (
    SELECT cust_id, pat_acct, count(*) AS n FROM pre_billing GROUP BY ALL
), sent AS (
    SELECT cust_id, pat_acct, count(*) AS n, sum(charges) FILTER (place = 1 AND pm_sk IS NOT NULL) AS total
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY cust_id, pat_acct, pm_sk ORDER BY created_at DESC NULLS LAST, bill_id DESC
        ) AS place
        FROM billing
    )
    GROUP BY ALL
), payments AS (
    SELECT cust_id, pat_acct, sum(charges) AS total
    FROM settlements WHERE kind = 'payment' AND NOT duplicate_payment GROUP BY ALL
)
SELECT cust_id, pat_acct,
    CASE WHEN payments.total > 0 THEN 'paid' WHEN sent.n > 0 THEN 'billed' WHEN claimed.n > 0 THEN 'claim'
         WHEN list_contains(queues, 'accepted') THEN 'accepted'
         WHEN list_contains(queues, 'rejected') THEN 'rejected'
         WHEN list_contains(queues, 'pending') THEN 'pending' ELSE 'unknown' END AS stage,
    coalesce(incoming.n, 0) AS incoming_bills,
    coalesce(claimed.n, 0) AS claims,
    coalesce(sent.n, 0) AS sends,
    coalesce(sent.total, 0)::DECIMAL(28, 2) AS billed,
    coalesce(payments.total, 0)::DECIMAL(28, 2) AS paid,
    (billed - paid)::DECIMAL(28, 2) AS balance
FROM incoming
FULL JOIN claimed USING (cust_id, pat_acct)
FULL JOIN sent USING (cust_id, pat_acct)
FULL JOIN payments USING (cust_id, pat_acct)
WHERE cust_id IS NOT NULL AND pat_acct IS NOT NULL
