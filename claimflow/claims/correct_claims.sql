-- Each claim line after the correction notes.
WITH encoded AS (
    SELECT *, text AS content FROM {{claim_lines}}
), claims AS (
    SELECT file_name, line_no, doc['vx_pm_sk'] AS vx_pm_sk, doc['vx_carrier_insured_last_name'] AS old_name
    FROM {{decoded_rows}}
)
SELECT c.file_name, c.line_no, vx_pm_sk,
    CASE WHEN vx_pm_sk IS NULL THEN 'invalid' WHEN a.pm_sk IS NULL THEN 'kept' ELSE 'withheld' END AS outcome,
    if(vx_pm_sk IS NULL, NULL, coalesce(new_name, old_name)) AS last_name,
    coalesce(new_name, old_name) IS DISTINCT FROM old_name AS renamed
FROM claims c
LEFT JOIN {{parse_name_corrections}} n ON n.pm_sk::VARCHAR = vx_pm_sk
LEFT JOIN {{parse_address_corrections}} a ON a.pm_sk::VARCHAR = vx_pm_sk
