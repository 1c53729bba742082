-- The claims without a description of which no code is known.
SELECT pm_sk, codes FROM {{describe_diagnoses}} WHERE dx_code_desc IS NULL
