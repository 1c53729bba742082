-- One row per bill and repair that could not be made.
WITH bills AS {{assessed_bills}}
SELECT id, cust_id, pat_acct, 'facility' AS repair,
    if(doc['facility'] IS NULL, 'no incoming name', 'no registered name') AS reason
FROM bills WHERE facility_outcome = 'failed'
UNION ALL
SELECT id, cust_id, pat_acct, 'city', 'unknown ZIP' FROM bills WHERE city_outcome = 'failed'
UNION ALL
SELECT id, cust_id, pat_acct, 'charges', 'total too far from the line sum' FROM bills WHERE charge_outcome = 'rejected'
UNION ALL
SELECT id, cust_id, pat_acct, 'charges', if(old_total IS NULL, 'unreadable total', 'unreadable line charge')
FROM bills WHERE charge_outcome = 'invalid'
