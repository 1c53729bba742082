-- Every claim's fax number and tax id after routing.
WITH changes AS {{preview_fax_routing}}
SELECT c.pm_sk, f.rule_id,
    if(f.rule_id IS NULL OR doc IS NULL, doc['send_fax_number'], f.new_value) AS send_fax_number,
    if(f.rule_id IS NULL, data_modified, true) AS data_modified,
    coalesce(t.new_value, doc['w9_tax_id']) AS w9_tax_id
FROM {{claim_documents}} c
LEFT JOIN changes f ON f.pm_sk = c.pm_sk AND f.field = 'send_fax_number'
LEFT JOIN changes t ON t.pm_sk = c.pm_sk AND t.field = 'w9_tax_id'
