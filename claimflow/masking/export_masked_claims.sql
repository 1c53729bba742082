-- Every key and value of the exported claims.
SELECT cohort, pm_sk, unnest(map_keys(masked)) AS field, unnest(map_values(masked)) AS value
FROM {{masked_documents}}
