-- For each unsent claim with neither fax nor payer id, the fax last used for its carrier and party.
WITH usage AS (
    SELECT insurance_name, claim_type, right(digits, 10) AS number, count(*) AS sends, max(created_at) AS last_billed
    FROM (SELECT *, regexp_replace(fax, '\D', '', 'g') AS digits FROM billing)
    WHERE sending_method = 'fax' AND length(digits) >= 10
    GROUP BY ALL
), best AS (
    SELECT * FROM usage
    QUALIFY row_number() OVER (
        PARTITION BY insurance_name, claim_type ORDER BY last_billed DESC NULLS LAST, sends DESC, number
    ) = 1
)
SELECT pm_sk, number AS suggested_fax, coalesce(sends, 0) AS sends, last_billed
FROM {{claim_documents}} LEFT JOIN best USING (insurance_name, claim_type)
WHERE status IN ('W', 'PB', 'E')
    AND coalesce(doc['send_fax_number'], '') = '' AND coalesce(doc['edi_payer_id'], '') = ''
