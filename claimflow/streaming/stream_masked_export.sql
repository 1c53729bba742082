-- One row per exported claim, with some keys of its masked document.
SELECT pm_sk, cohort, cardinality(masked)::INTEGER AS key_count,
    masked['pat_acct'] AS pat_acct,
    masked['vx_carrier_claim_number'] AS vx_carrier_claim_number,
    masked['vx_carrier_name'] AS vx_carrier_name,
    masked['edi_payer_id'] AS edi_payer_id,
    masked['LX01_charge'] AS first_line_charge
FROM {{masked_documents}}
