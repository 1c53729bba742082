-- The enrollment table after loading the two-field rosters.
WITH roster AS (
    SELECT file_name, cust_id,
        replace(f[1], '-', '') AS billing_provider_taxid, translate(f[2], ',''-', '') AS billing_provider
    FROM {{roster_lines}} WHERE folder = 'names' AND len(f) >= 2
    QUALIFY row_number() OVER (PARTITION BY file_name, billing_provider_taxid ORDER BY line_no DESC) = 1
)
SELECT * FROM {{enlarged_enrollment}}
