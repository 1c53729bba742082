-- Every send of the listed source bills beside fields of its claim.
SELECT bill_id, b.pm_sk, b.src_sk, b.cust_id, b.pat_acct, b.claim_num, b.insurance_name, charges,
    sending_method, fax, accident_state, bill_sent_at,
    doc['vx_carrier_lob'] AS vx_carrier_lob,
    doc['vx_accident_state'] AS vx_accident_state,
    doc['vx_carrier_insured_state'] AS vx_carrier_insured_state,
    doc['service_date'] AS service_date
FROM billing b LEFT JOIN {{claim_documents}} c ON c.pm_sk = b.pm_sk
WHERE b.src_sk IN (SELECT key FROM {{key_lists}} WHERE folder = 'sources')
