-- The enrollment table after loading the five-field rosters.
WITH roster AS (
    SELECT DISTINCT file_name, cust_id,
        replace(f[1], '-', '') AS billing_provider_taxid,
        translate(f[2], ',''-', '') AS billing_provider,
        nullif(f[3], '') AS billing_provider_npi,
        nullif(replace(f[4], '-', ''), '') AS billing_provider_addr,
        nullif(translate(f[5], '()- ', ''), '') AS billing_provider_phone
    FROM {{roster_lines}} WHERE folder = 'contacts' AND len(f) >= 5
)
SELECT * FROM {{enlarged_enrollment}}
