-- Per code that the list lacks, the claims that wait for it.
SELECT code, count(*) AS claims, count(*) FILTER (dx_code_desc IS NULL) AS blocked_claims, min(pm_sk) AS first_pm_sk
FROM (SELECT DISTINCT pm_sk, dx_code_desc, unnest(string_split(codes, ',')) AS code FROM {{describe_diagnoses}})
WHERE code <> '' AND code NOT IN (SELECT code FROM code_sets WHERE code_set = 'icd' AND info IS NOT NULL)
GROUP BY ALL
