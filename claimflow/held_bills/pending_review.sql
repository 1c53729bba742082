-- The staged bills with hold reason, one-line addresses, amount and age.
SELECT id, created_at::DATE AS created_date, doc['claim_type'] AS claim_type, cust_id, pat_acct,
    coalesce(gross_charges, round(
        if(regexp_full_match(doc['total_charges'], '-?\d{1,12}(\.\d{1,2})?'), doc['total_charges'], NULL)
            ::DECIMAL(18, 2)
    ))::DECIMAL(18, 2) AS total_charges,
    CASE WHEN notes <> '' THEN notes WHEN doc['holding_info'] <> '' THEN doc['holding_info']
         ELSE coalesce(doc['reject_info'], doc['hodling_info']) END AS hold_reason,
    doc['billing_provider_taxid'] AS billing_provider_taxid,
    concat(doc['patient_addr1'], ', ', doc['patient_addr2'], ', ', doc['patient_city'], ', ',
        doc['patient_state'], ' ', doc['patient_zip']) AS patient_addr,
    doc['facility'] AS facility,
    doc['facility_npi'] AS facility_npi,
    concat(doc['facility_addr1'], ', ', doc['facility_addr2'], ', ', doc['facility_city'], ', ',
        doc['facility_state'], ' ', doc['facility_zip']) AS facility_addr,
    doc['holding_flag'] AS holding_flag,
    doc['reject_flag'] AS reject_flag,
    (DATE '2022-01-21' - created_at::DATE)::INTEGER AS aging
FROM {{staged_bills}}
