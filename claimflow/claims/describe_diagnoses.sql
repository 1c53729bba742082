-- The claims that lack a diagnosis description, with the one that their known codes give.
WITH candidates AS (
    SELECT pm_sk, translate(doc['diagnoses'], '. ', '') AS codes
    FROM {{claim_documents}}
    WHERE status IN ('PB', 'W') AND doc['claim_type'] = '837P' AND NOT map_contains(doc, 'dx_code_desc')
        AND cust_id IS NOT NULL AND cust_id NOT IN (SELECT cust_id FROM customers WHERE skip_diagnoses)
), descriptions AS (
    SELECT pm_sk, string_agg(concat_ws('|', code, info), '@' ORDER BY code) AS text
    FROM (SELECT DISTINCT pm_sk, unnest(string_split(codes, ',')) AS code FROM candidates)
    JOIN code_sets USING (code)
    WHERE code_set = 'icd' AND info IS NOT NULL
    GROUP BY ALL
)
SELECT pm_sk, codes, upper(replace(text, '''', '')) AS dx_code_desc
FROM candidates LEFT JOIN descriptions USING (pm_sk)
