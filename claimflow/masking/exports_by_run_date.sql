-- Ledger entries per New York date and cohort.
SELECT timezone('America/New_York', timezone('UTC', created_at))::DATE AS run_date, export_cohort AS cohort,
    count(*) AS entries, coalesce(sum(total_charges), 0)::DECIMAL(28, 2) AS total_charges
FROM mask_ledger LEFT JOIN customers USING (cust_id) WHERE created_at IS NOT NULL
GROUP BY ALL
