-- The claim lines with everything that cleaning finds out about them.
WITH uncleaned AS {{claim_lines}}
SELECT *, doc['vx_pm_sk'] AS vx_pm_sk,
    regexp_replace(doc['send_fax_number'], '\D', '', 'g') AS send_fax_number,
    trim(upper(doc['dx_code_desc']), E' \t\n\f\r') AS dx_code_desc,
    coalesce(pay_to_zip9, doc['pay_to_zip']) AS pay_to_zip,
    coalesce(facility_zip9, doc['facility_zip']) AS facility_zip
FROM {{cleaned_rows}}
