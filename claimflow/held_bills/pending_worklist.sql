-- The staged bills with their customer's name.
SELECT id, cust_id, cust_name, pat_acct, gross_charges, notes, is_exception_corrected, created_at
FROM {{staged_bills}} LEFT JOIN customers USING (cust_id)
