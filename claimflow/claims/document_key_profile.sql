-- How often each document key is absent, null, empty or filled, per table.
WITH docs AS (
    SELECT 'pre_billing' AS source, doc FROM {{claim_documents}}
    UNION ALL
    SELECT 'raw_bills', doc FROM {{bill_documents}}
), totals AS (
    SELECT source, count(doc) AS total FROM docs GROUP BY ALL
)
SELECT source, field, total - count(*) AS absent,
    count(*) FILTER (value IS NULL) AS null_valued,
    count(*) FILTER (value = '') AS empty_valued,
    count(*) FILTER (value <> '') AS filled
FROM (SELECT source, unnest(map_keys(doc)) AS field, unnest(map_values(doc)) AS value FROM docs)
JOIN totals USING (source)
GROUP BY source, field, total
