-- Each field that the edit files set, with the line that decides it.
SELECT pm_sk, target, field, value, file_name, line_no FROM {{effective_edits}}
