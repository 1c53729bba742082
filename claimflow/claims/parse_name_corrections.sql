-- The last usable corrected name per claim.
SELECT try_cast(regexp_extract(line, '^\d+') AS BIGINT) AS pm_sk,
    regexp_extract(line, 'changed to\s(.*)\)', 1) AS new_name, file_name, line_no
FROM inbox_lines
WHERE folder = 'corrections' AND regexp_matches(line, '^\d{7,18}\s\|\s.*changed to\s.*\)')
    AND NOT contains(new_name, '[')
QUALIFY row_number() OVER (
    PARTITION BY try_cast(regexp_extract(line, '\d+') AS BIGINT) ORDER BY file_name DESC, line_no DESC
) = 1
