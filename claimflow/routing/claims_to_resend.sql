-- The claims that are listed to be sent again.
SELECT * FROM {{claim_documents}} WHERE pm_sk IN (SELECT key FROM {{key_lists}} WHERE folder = 'resend')
