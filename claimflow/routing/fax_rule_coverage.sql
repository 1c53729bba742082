-- Per fax rule, the claims that it matches and those that it wins.
SELECT rule_id, rule_set, TRY(regexp_matches('', carrier)) IS NOT NULL AS valid_pattern,
    count(pm_sk) AS matching_claims, count(*) FILTER (place = 1) AS won_claims
FROM routing_rules LEFT JOIN {{fax_rule_matches}} USING (rule_id)
WHERE rule_set IN ('directory', 'state', 'prefix')
GROUP BY rule_id, rule_set, carrier
