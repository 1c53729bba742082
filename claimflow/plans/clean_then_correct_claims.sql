-- The claim lines that pass cleaning and have no address correction.
SELECT c.file_name, c.line_no, vx_pm_sk, coalesce(new_name, doc['vx_carrier_insured_last_name']) AS last_name,
    send_fax_number, dx_code_desc, pay_to_zip, facility_zip
FROM {{cleaned_lines}} c
LEFT JOIN {{parse_name_corrections}} n ON n.pm_sk::VARCHAR = vx_pm_sk
ANTI JOIN {{parse_address_corrections}} a ON a.pm_sk::VARCHAR = vx_pm_sk
WHERE outcome = 'pass' AND vx_pm_sk IS NOT NULL
