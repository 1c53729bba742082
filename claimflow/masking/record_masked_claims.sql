-- The ledger with one more entry per exported claim.
SELECT *, false AS added FROM mask_ledger
UNION ALL
SELECT if(regexp_full_match(masked['cust_id'], '\d{1,18}'), masked['cust_id'], NULL)::BIGINT,
    masked['pat_acct'],
    if(regexp_full_match(masked['total_charges'], '-?\d{1,12}(\.\d{1,2})?'), masked['total_charges'], NULL)
        ::DECIMAL(18, 2),
    masked['vx_carrier_claim_number'],
    TIMESTAMP '2022-01-21 12:00',
    true
FROM {{masked_documents}}
