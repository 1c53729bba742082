-- The recent pending bills with a usable address whose account was neither accepted nor rejected.
SELECT * REPLACE (if(notes ILIKE '%autohold%', NULL, notes) AS notes)
FROM {{bill_documents}}
ANTI JOIN (SELECT * FROM raw_bills WHERE queue IN ('accepted', 'rejected')) USING (cust_id, pat_acct)
WHERE queue = 'pending' AND NOT processed AND DATE '2022-01-21' - created_at::DATE < 30
    AND len(regexp_extract_all(doc['patient_zip'], '\d')) IN (5, 9)
    AND doc['patient_state'] <> 'PR'
    AND doc['patient_addr1'] NOT ILIKE '%calle lumera%'
    AND doc['patient_city'] NOT IN ('PORTO VELMAR', 'SAN ORVEL')
