-- The claims without a description, in key order, in batches of 2,000.
SELECT pm_sk, place // 2000 + 1 AS batch_no, (place % 2000 + 1)::INTEGER AS slot
FROM (SELECT pm_sk, row_number() OVER (ORDER BY pm_sk) - 1 AS place FROM {{describe_diagnoses}})
