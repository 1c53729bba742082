-- The listed claims with routing fields and three versions of name, address and phone.
SELECT pm_sk, created_at::DATE AS created_date, cust_id, pat_acct, claim_num, insurance_name,
    doc['claim_type'] AS form,
    doc['vx_claim_type'] AS fp_tp,
    doc['vx_carrier_lob'] AS vx_carrier_lob,
    doc['vx_carrier_insured_state'] AS vx_carrier_insured_state,
    doc['send_fax_number'] AS send_fax_number,
    doc['edi_payer_id'] AS edi_payer_id,
    concat(doc['vx_carrier_insured_first_name'], '|', doc['vx_carrier_patient_first_name'], '|',
        doc['patient_firstname']) AS first_names,
    concat(doc['vx_carrier_insured_last_name'], '|', doc['vx_carrier_patient_last_name'], '|',
        doc['patient_lastname']) AS last_names,
    concat(doc['vx_carrier_insured_address_1'], '|', doc['vx_carrier_patient_address_1'], '|',
        doc['patient_addr1']) AS addresses,
    concat(coalesce(doc['vx_carrier_insured_phone'], doc['vx_carrier_insured_pone']), '|',
        doc['vx_carrier_patient_phone'], '|', doc['patient_phone']) AS phones,
    doc['vx_accident_state'] AS vx_accident_state,
    doc['vx_date_of_loss'] AS vx_date_of_loss,
    doc['admission_date'] AS admission_date,
    doc['discharge_date'] AS discharge_date,
    doc['facility_code'] AS facility_code,
    doc['claim_filing_indicator'] AS claim_filing_indicator
FROM {{claims_to_resend}}
