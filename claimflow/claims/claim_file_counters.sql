-- What became of the lines of each claim file.
SELECT file_name, count(*) AS total_lines,
    count(*) FILTER (outcome IS NULL) AS skipped,
    count(*) FILTER (outcome = 'pass') AS passed,
    count(*) FILTER (outcome = 'clamp') AS clamped,
    count(*) FILTER (outcome = 'error') AS errors,
    count(*) FILTER (outcome = 'invalid') AS invalid,
    count(pay_to_zip9) + count(facility_zip9) AS zips_expanded
FROM inbox_lines LEFT JOIN {{cleaned_lines}} USING (file_name, line_no)
WHERE folder = 'claims'
GROUP BY ALL
