-- The claims due for export with their masked documents.
SELECT cohort, pm_sk, map_concat(
    map_from_entries([
        e FOR e IN map_entries(doc)
        IF e.key NOT IN ('patient_ssn', 'patient_dob', 'vx_carrier_patient_dob', 'vx_carrier_patient_birth_year')
            AND (e.key NOT LIKE 'LX%' OR e.key LIKE 'LX01%')
    ]),
    MAP {
        'edi_payer_id': '12345',
        'vx_carrier_name': 'EXAMPLE PAYER',
        'vx_carrier_address_1': '1 SAMPLE RD',
        'vx_carrier_address_2': '',
        'vx_carrier_city': 'ELDMOOR',
        'vx_carrier_state': 'GA',
        'vx_carrier_zip': '00001',
        'vx_carrier_phone': '5555550100',
        'LX01_charge': doc['total_charges'],
        'LX01_procedure_code': '99285'
    }
) AS masked
FROM {{claim_documents}} JOIN {{claims_due_for_export}} USING (pm_sk)
