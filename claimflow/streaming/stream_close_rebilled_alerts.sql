-- The open alerts that some bill answers.
SELECT * EXCLUDE (processed, closed_by) FROM {{resolve_alerts}} WHERE closed_by = 'rebilled'
