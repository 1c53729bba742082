-- The listed claims' payer ids after the last matching workers' compensation rule.
WITH claims AS {{claims_to_resend}},
winners AS (
    SELECT pm_sk, rule_id, payer_id
    FROM claims JOIN (SELECT * FROM routing_rules WHERE rule_set = 'work_comp')
        ON if(exact_name, carrier = insurance_name, TRY(regexp_matches(insurance_name, carrier, 'i')))
    WHERE doc['claim_type'] = '837P' AND doc['vx_carrier_lob'] = 'WORKERS COMP & EMPLOYERS LIABILITY'
    QUALIFY row_number() OVER (PARTITION BY pm_sk ORDER BY rule_id DESC) = 1
)
SELECT pm_sk, rule_id, if(rule_id IS NULL, doc['edi_payer_id'], payer_id) AS edi_payer_id
FROM claims LEFT JOIN winners USING (pm_sk)
