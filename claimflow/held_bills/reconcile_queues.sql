-- The open pending and rejected bills whose account has reached another queue.
WITH bills AS (
    SELECT * EXCLUDE (doc, content), coalesce(doc['holding_info'], doc['reject_info']) AS reason
    FROM {{bill_documents}}
), matches AS (
    SELECT b.queue, b.id, cust_id, pat_acct, other.queue AS matched_queue,
        min(other.created_at) - INTERVAL 1 HOUR AS processed_at
    FROM bills b JOIN bills other USING (cust_id, pat_acct)
    WHERE b.queue IN ('pending', 'rejected') AND NOT b.processed AND DATE '2022-01-21' - b.created_at::DATE < 30
    GROUP BY b.queue, b.id, cust_id, pat_acct, other.queue
    HAVING other.queue = 'accepted'
        OR b.queue = 'pending' AND other.queue = 'rejected' AND bool_or(other.reason = b.holding_info)
)
SELECT * FROM matches QUALIFY row_number() OVER (PARTITION BY queue, id ORDER BY matched_queue) = 1
