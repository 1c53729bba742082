-- The claims whose account and claim number are each somewhere in the search lists.
WITH searches AS (
    SELECT nullif(f[1], '') AS account, nullif(f[2], '') AS number
    FROM (SELECT string_split(line, '|') AS f FROM inbox_lines WHERE folder = 'searches')
    WHERE len(f) = 2
)
SELECT pm_sk, src_sk, cust_id, pat_acct, claim_num, insurance_name,
    doc['vx_accident_state'] AS vx_accident_state,
    doc['vx_carrier_insured_state'] AS vx_carrier_insured_state,
    doc['edi_payer_id'] AS edi_payer_id,
    doc['vx_carrier_lob'] AS vx_carrier_lob,
    doc['work_comp_flag'] AS work_comp_flag
FROM {{claim_documents}}
WHERE pat_acct IN (SELECT account FROM searches) AND claim_num IN (SELECT number FROM searches)
