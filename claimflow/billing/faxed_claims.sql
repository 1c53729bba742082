-- The fax sends of one carrier's claims that have a fax number in their document.
SELECT bill_id, c.pm_sk, b.created_at::DATE AS billed_at, c.cust_id, c.pat_acct, c.insurance_name,
    doc['send_fax_number'] AS fax, doc['vx_claim_type'] AS vx_claim_type, doc['vx_carrier_lob'] AS vx_carrier_lob
FROM billing b JOIN {{claim_documents}} c ON c.pm_sk = b.pm_sk
WHERE sending_method = 'fax' AND c.insurance_name ILIKE '%norvane%' AND doc['send_fax_number'] <> ''
