-- The enrollment table after loading the CSV rosters.
WITH records AS (
    SELECT file_name, cust_id, [
        trim(if(regexp_matches(field, '^\s*"'), regexp_replace(field, '^\s*"|"("?)', '\1', 'g'), field), E' \t\n\f\r')
        FOR field IN regexp_extract_all(',' || line, ',((?:\s*(?:"[^"]*")+)?[^,]*)', 1)
    ] AS f
    FROM {{roster_lines}} WHERE folder = 'taxonomy' AND line_no <> 1
), roster AS (
    SELECT DISTINCT file_name, cust_id,
        translate(f[1], ',''-', '') AS billing_provider,
        replace(f[2], '-', '') AS billing_provider_taxid,
        nullif(f[3], '') AS billing_provider_npi,
        nullif(f[4], '') AS billing_provider_taxonomy
    FROM records WHERE len(f) >= 4
)
SELECT * FROM {{enlarged_enrollment}}
