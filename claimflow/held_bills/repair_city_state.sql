-- The patient's city and state according to the ZIP, for each bill held over them.
WITH assessed AS (
    SELECT id, doc['patient_city'] AS old_city, doc['patient_state'] AS old_state, city, state,
        CASE WHEN old_city = 'DPO' AND old_state = 'AE' THEN 'allowed'
             WHEN city IS NULL OR state IS NULL THEN 'failed' ELSE 'fixed' END AS outcome
    FROM {{staged_bills}}
    LEFT JOIN code_sets ON code_set = 'zip' AND code = regexp_replace(doc['patient_zip'], '\D', '', 'g')[1:5]
    WHERE regexp_matches(doc['holding_info'], 'city name|state')
)
SELECT id, old_city, old_state, if(outcome = 'fixed', city, old_city) AS new_city,
    if(outcome = 'fixed', state, old_state) AS new_state, outcome
FROM assessed
