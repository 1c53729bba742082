-- The staged bills' document keys after all repairs.
SELECT id, fixes,
    coalesce(resolved_name, doc['facility']) AS facility,
    coalesce(new_city, doc['patient_city']) AS patient_city,
    coalesce(new_state, doc['patient_state']) AS patient_state,
    doc['patient_zip'][1:5] AS patient_zip,
    coalesce(new_total, doc['total_charges']) AS total_charges,
    coalesce(new_total, doc['balance']) AS balance,
    CASE WHEN fixes = 0 AND charge_outcome IS DISTINCT FROM 'rejected' THEN doc['holding_flag']
         WHEN regexp_full_match(doc['holding_info'], '[\s;]*[^;]+[\s;]*') THEN 'N' ELSE 'Y' END AS holding_flag,
    CASE WHEN charge_outcome = 'rejected' THEN 'Y' WHEN fixes > 0 THEN 'N' ELSE doc['reject_flag'] END AS reject_flag,
    if(charge_outcome = 'rejected', '', doc['holding_info']) AS holding_info,
    if(charge_outcome = 'rejected', doc['holding_info'], doc['reject_info']) AS reject_info
FROM {{assessed_bills}}
