-- One typed row per claim and service line.
WITH entries AS (
    SELECT pm_sk, unnest(map_keys(doc)) AS key, unnest(map_values(doc)) AS value FROM {{claim_documents}}
), fields AS (
    SELECT pm_sk, regexp_extract(key, '\d+') AS line_label, regexp_extract(key, '_(.*)', 1) AS field, value,
        if(regexp_full_match(value, '-?\d{1,12}(\.\d{1,2})?'), value, NULL)::DECIMAL(18, 2) AS amount
    FROM entries WHERE regexp_matches(key, '^LX\d{2,3}_.')
)
SELECT pm_sk, line_label, line_label::INTEGER AS line_no,
    max(value) FILTER (field = 'procedure_code') AS procedure_code,
    try_strptime(max(value) FILTER (field = 'service_date' AND regexp_full_match(value, '\d{8}')), '%Y%m%d')::DATE
        AS service_date,
    (max(value) FILTER (field = 'units' AND regexp_full_match(value, '\d{1,9}')))::INTEGER AS units,
    max(amount) FILTER (field = 'charge') AS charge,
    max(amount) FILTER (field = 'non_covered_charge') AS non_covered_charge
FROM fields GROUP BY pm_sk, line_label
