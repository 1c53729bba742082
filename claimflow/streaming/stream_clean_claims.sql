-- The claim lines that pass cleaning.
SELECT * EXCLUDE (outcome, gap_days) FROM {{clean_claims}} WHERE outcome = 'pass'
