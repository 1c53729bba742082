-- The alerts of the claims that are to be sent again.
SELECT * FROM alerts WHERE pm_sk IN (SELECT key FROM {{key_lists}} WHERE folder = 'resend')
