-- All address corrections as document changes, provided that some claim was withheld.
SELECT * FROM (
    SELECT DATE '2022-01-21' AS run_date, pm_sk, 'document' AS target,
        'vx_carrier_insured_' || unnest(['zip', 'address_1', 'city', 'state']) AS field,
        unnest([zip, addr1, city, state]) AS value
    FROM {{parse_address_corrections}}
)
WHERE value IS NOT NULL AND EXISTS (SELECT * FROM {{correct_claims}} WHERE outcome = 'withheld')
