-- The directory's carriers that match either of two patterns.
SELECT rule_id, carrier, fax, tp_fax FROM routing_rules
WHERE rule_set = 'directory' AND regexp_matches(carrier, 'kel|mutual$', 'i')
