-- Every routable claim with every rule that could route it. The one in place 1 wins.
WITH tiers AS (
    SELECT *,
        CASE WHEN rule_set = 'state' THEN 3 WHEN rule_set = 'prefix' THEN 4
             WHEN rule_set <> 'directory' OR contains(carrier, 'NORVANE') THEN NULL
             WHEN fax = tp_fax THEN 1 WHEN fax <> tp_fax THEN 2 END AS tier,
        if(tier = 1, trim(carrier, E' \t\n\f\r'), carrier) AS pattern
    FROM routing_rules
), found AS (
    SELECT insurance_name, pattern
    FROM (SELECT DISTINCT insurance_name FROM pre_billing)
    JOIN (SELECT DISTINCT pattern FROM tiers) ON TRY(regexp_matches(insurance_name, pattern, 'i'))
)
SELECT pm_sk, rule_id,
    CASE WHEN tier = 1 THEN trim(fax, E' \t\n\f\r') WHEN tier = 2 AND claim_type = 'TP' THEN tp_fax
         ELSE fax END AS fax,
    row_number() OVER (PARTITION BY pm_sk ORDER BY tier, rule_id) AS place
FROM {{claim_documents}} c JOIN found USING (insurance_name) JOIN tiers USING (pattern)
WHERE NOT data_modified AND status IN ('W', 'PB', 'E') AND CASE tier
    WHEN 1 THEN c.created_at > TIMESTAMP '2019-07-01'
    WHEN 2 THEN c.created_at > TIMESTAMP '2019-07-01' AND claim_type IN ('FP', 'TP')
    WHEN 3 THEN doc[state_key] = state AND (created_after IS NULL OR c.created_at > created_after)
        AND (needs_no_payer_id IS NOT TRUE OR doc['edi_payer_id'] IS NULL)
    WHEN 4 THEN status = 'PB' AND starts_with(claim_num, claim_prefix)
END
