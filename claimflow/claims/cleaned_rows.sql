-- The enclosing statement's "uncleaned" rows with the outcome of cleaning their text, and any long ZIPs.
WITH encoded AS (
    SELECT *, replace(text, '''', '') AS content FROM uncleaned
), long_zips AS (
    SELECT [code[1:5], info, city, state] AS address, min(code) AS code
    FROM code_sets WHERE code_set = 'zip9' AND info || city || state IS NOT NULL
    GROUP BY ALL
), dated AS (
    SELECT *, doc['vx_date_of_loss'] AS loss,
        doc[if(doc['claim_type'] = '837P', 'LX01_service_date', 'LX001_service_date')] AS service,
        CASE WHEN regexp_full_match(loss, '\d{8}') AND regexp_full_match(service, '\d{8}')
            THEN (try_strptime(loss, '%Y%m%d')::DATE - try_strptime(service, '%Y%m%d')::DATE)::INTEGER
        END AS gap_days
    FROM {{decoded_rows}}
)
SELECT dated.*, p.code AS pay_to_zip9, f.code AS facility_zip9,
    CASE WHEN gap_days IS NULL THEN 'invalid' WHEN gap_days > 7 THEN 'error' WHEN gap_days > 0 THEN 'clamp'
         ELSE 'pass' END AS outcome
FROM dated
LEFT JOIN long_zips p
    ON p.address = [doc['pay_to_zip'], doc['pay_to_addr1'], doc['pay_to_city'], doc['pay_to_state']]
LEFT JOIN long_zips f
    ON f.address = [doc['facility_zip'], doc['facility_addr1'], doc['facility_city'], doc['facility_state']]
