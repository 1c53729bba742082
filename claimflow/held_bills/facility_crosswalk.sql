-- Each customer's incoming facility names and NPIs, and what they resolve to.
WITH bills AS {{pending_review}},
resolutions AS (
    SELECT DISTINCT facility, facility_npi, resolved_name
    FROM bills JOIN {{resolve_facility_names}} USING (id) WHERE outcome = 'fixed'
)
SELECT DISTINCT cust_id, facility AS incoming_name, facility_npi, coalesce(resolved_name, '') AS resolved_name,
    count(*) OVER (PARTITION BY facility) AS n_bills
FROM bills LEFT JOIN resolutions USING (facility, facility_npi)
WHERE hold_reason ILIKE '%facility name%'
