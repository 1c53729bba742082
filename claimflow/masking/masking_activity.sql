-- The ten newest daily counts of exported claims per customer.
SELECT created_at::DATE AS export_date, cust_id, count(*) AS claims
FROM mask_ledger JOIN customers USING (cust_id) WHERE export_cohort IS NOT NULL
GROUP BY ALL ORDER BY export_date DESC NULLS FIRST, cust_id LIMIT 10
