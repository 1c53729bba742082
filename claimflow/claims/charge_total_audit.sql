-- The claims whose stated total isn't the sum of their lines.
WITH unsummed AS (SELECT pm_sk, doc FROM {{claim_documents}} WHERE doc IS NOT NULL)
SELECT pm_sk, if(total IS NULL OR line_sum IS NULL, 'unreadable', 'mismatch') AS finding,
    total AS total_charges, line_sum, abs(total - line_sum)::DOUBLE / nullif(line_sum, 0)::DOUBLE AS relative_gap
FROM {{summed_rows}}
WHERE total IS NULL OR line_sum IS NULL OR total <> line_sum
