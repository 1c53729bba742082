-- The staged bills with the outcome of each repair.
SELECT b.id, b.cust_id, b.pat_acct, b.doc, resolved_name, new_city, new_state, old_total, new_total,
    f.outcome AS facility_outcome, c.outcome AS city_outcome, t.outcome AS charge_outcome,
    if(f.outcome = 'fixed', 1, 0) + if(c.outcome = 'fixed', 1, 0) + if(t.outcome = 'fixed', 1, 0) AS fixes
FROM {{staged_bills}} b
LEFT JOIN {{resolve_facility_names}} f USING (id)
LEFT JOIN {{repair_city_state}} c USING (id)
LEFT JOIN {{reconcile_charges}} t USING (id)
