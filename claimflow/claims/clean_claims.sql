-- Each claim line after cleaning.
SELECT file_name, line_no, vx_pm_sk, outcome, gap_days, send_fax_number, dx_code_desc, pay_to_zip, facility_zip
FROM {{cleaned_lines}}
