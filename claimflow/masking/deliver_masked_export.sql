-- The exported claims of each cohort in the order of their creation.
SELECT cohort, row_number() OVER (PARTITION BY cohort ORDER BY c.created_at, pm_sk) AS line_no,
    masked['vx_pm_sk'] AS vx_pm_sk, masked['pat_acct'] AS pat_acct,
    masked['vx_carrier_claim_number'] AS vx_carrier_claim_number, masked['total_charges'] AS total_charges,
    cardinality(masked)::INTEGER AS key_count
FROM {{masked_documents}} JOIN pre_billing c USING (pm_sk)
