-- The 20 most recently used fax numbers of two carriers.
SELECT printed_fax AS fax, insurance_name, claim_type, max(created_at) AS last_billed, count(*) AS sends
FROM {{formatted_sends}} b
WHERE b.fax <> '' AND regexp_matches(insurance_name, 'norvane|galvero', 'i')
GROUP BY ALL
ORDER BY last_billed DESC NULLS FIRST, sends DESC, 1, insurance_name, claim_type NULLS LAST
LIMIT 20
