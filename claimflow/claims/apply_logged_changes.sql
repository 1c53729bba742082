-- The fields for which the cleaning log holds one value, with their value before and after.
SELECT pm_sk, target, field,
    CASE WHEN target = 'document' THEN doc[field] WHEN field = 'status' THEN status ELSE note END AS old_value,
    value AS new_value
FROM {{log_cleaning_changes}} JOIN {{claim_documents}} USING (pm_sk)
WHERE target = 'column' OR doc IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY pm_sk, target, field) = 1
