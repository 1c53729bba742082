-- The listed claims' routing fields after the last matching fax rule.
WITH claims AS (
    SELECT * FROM {{claims_to_resend}} WHERE doc IS NOT NULL
), winners AS (
    SELECT pm_sk, rule_id, fax
    FROM claims JOIN (SELECT * FROM routing_rules WHERE rule_set IN ('state_fax', 'resend'))
        ON TRY(regexp_matches(insurance_name, carrier, 'i'))
    WHERE rule_set = 'state_fax' AND state = doc['vx_carrier_insured_state']
        OR rule_set = 'resend' AND (fp_tp IS NULL OR fp_tp = doc['vx_claim_type'])
    QUALIFY row_number() OVER (PARTITION BY pm_sk ORDER BY rule_set = 'resend' DESC, rule_id DESC) = 1
)
SELECT pm_sk, rule_id,
    if(rule_id IS NULL, doc['send_fax_number'], fax) AS send_fax_number,
    if(rule_id IS NULL, doc['edi_payer_id'], NULL) AS edi_payer_id,
    rule_id IS NULL AND map_contains(doc, 'edi_payer_id') AS has_payer_key
FROM claims LEFT JOIN winners USING (pm_sk)
