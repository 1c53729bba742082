-- The channels of paid claims outside auto insurance, from all combinations within each account.
WITH sends AS (
    SELECT DISTINCT cust_id, pat_acct, insurance_name, sending_method,
        if(sending_method = 'edi', NULL, printed_fax) AS fax, bill_sent_at::DATE::VARCHAR AS sent_on
    FROM {{formatted_sends}}
), payments AS (
    SELECT DISTINCT cust_id, pat_acct, trans_date::VARCHAR AS paid_on
    FROM settlements WHERE kind = 'payment' AND NOT duplicate_payment AND charges <> 0
), invoices AS (
    SELECT DISTINCT cust_id, pat_acct, invoiced_at::DATE::VARCHAR AS invoiced_on
    FROM settlements WHERE kind = 'invoice' AND NOT duplicate_payment AND invoiced_at IS NOT NULL
), claims AS (
    SELECT DISTINCT cust_id, pat_acct, cust_id || '-' || pat_acct AS account,
        doc['vx_carrier_lob'] AS vx_carrier_lob, doc['vx_claim_type'] AS vx_claim_type,
        doc['edi_payer_id'] AS edi_payer_id
    FROM {{claim_documents}} WHERE doc['vx_carrier_lob'] NOT IN ('AUTO (PERSONAL)', 'AUTO (COMMERCIAL)')
)
SELECT vx_carrier_lob, vx_claim_type, insurance_name, sending_method, edi_payer_id, fax,
    string_agg(DISTINCT sent_on, ';  ' ORDER BY sent_on) AS sent_dates,
    string_agg(DISTINCT paid_on, ';  ' ORDER BY paid_on) AS payment_dates,
    string_agg(DISTINCT invoiced_on, ';  ' ORDER BY invoiced_on) AS invoice_dates,
    string_agg(DISTINCT account, ';  ' ORDER BY account) AS accounts
FROM sends
JOIN payments USING (cust_id, pat_acct)
JOIN invoices USING (cust_id, pat_acct)
JOIN claims USING (cust_id, pat_acct)
WHERE fax IS NOT NULL OR edi_payer_id IS NOT NULL
GROUP BY ALL
