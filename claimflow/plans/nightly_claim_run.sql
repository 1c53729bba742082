-- Every claim after the nightly run. No stage reads a key that an earlier one writes, so each can be
-- worked out from the original table.
WITH claims AS {{claim_documents}},
uncleaned AS (
    SELECT pm_sk, content AS text FROM claims WHERE status = 'PB' AND doc IS NOT NULL
)
SELECT pm_sk, outcome,
    if(outcome = 'error', 'E', status) AS status,
    if(outcome = 'error', 'accident date is much later than service date', note) AS note,
    r.data_modified,
    coalesce(d.dx_code_desc, c.doc['dx_code_desc']) AS dx_code_desc,
    r.send_fax_number, r.w9_tax_id,
    if(outcome = 'clamp', service, c.doc['vx_date_of_loss']) AS vx_date_of_loss,
    coalesce(pay_to_zip9, c.doc['pay_to_zip']) AS pay_to_zip,
    coalesce(facility_zip9, c.doc['facility_zip']) AS facility_zip
FROM claims c
JOIN {{route_faxes}} r USING (pm_sk)
LEFT JOIN {{describe_diagnoses}} d USING (pm_sk)
LEFT JOIN {{cleaned_rows}} USING (pm_sk)
