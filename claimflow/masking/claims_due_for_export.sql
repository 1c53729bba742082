-- The billed claims of exporting customers that the ledger lacks.
SELECT pm_sk, export_cohort AS cohort
FROM {{claim_documents}} c
JOIN customers USING (cust_id)
SEMI JOIN billing USING (pm_sk)
ANTI JOIN mask_ledger l ON l.pat_acct = c.pat_acct AND l.vx_carrier_claim_number = doc['vx_carrier_claim_number']
WHERE doc IS NOT NULL AND export_cohort IS NOT NULL AND c.created_at::DATE > DATE '2021-08-01'
