-- Each field that the edit files set, with its value before and after.
SELECT pm_sk, target, field, old_value, value AS new_value, changes FROM {{effective_edits}}
