-- The fax numbers and tax ids that routing would set.
WITH claims AS {{claim_documents}}
SELECT pm_sk, 'send_fax_number' AS field, rule_id, doc['send_fax_number'] AS old_value, fax AS new_value
FROM claims JOIN {{fax_rule_matches}} USING (pm_sk) WHERE place = 1
UNION ALL
SELECT pm_sk, 'w9_tax_id', NULL, code, '0' || code[1] || '-' || code[2:]
FROM claims JOIN code_sets ON code_set = 'bad_tax_id' AND code = doc['w9_tax_id'] WHERE status = 'PB'
