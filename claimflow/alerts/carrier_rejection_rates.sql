-- The share of a carrier's claims, by month first billed, that drew an alert, and the commonest code.
WITH billed AS (
    SELECT c.pm_sk, c.insurance_name, date_trunc('month', min(b.created_at))::DATE AS bill_month
    FROM pre_billing c JOIN billing b ON b.pm_sk = c.pm_sk
    WHERE b.created_at IS NOT NULL
    GROUP BY c.pm_sk, c.insurance_name
), paired AS (
    SELECT b.*, a.pm_sk AS alerted, a.code FROM billed b LEFT JOIN alerts a ON a.pm_sk = b.pm_sk
), rates AS (
    SELECT insurance_name, bill_month,
        count(DISTINCT pm_sk) AS billed_claims, count(DISTINCT alerted) AS alerted_claims
    FROM paired GROUP BY ALL
), top_codes AS (
    SELECT insurance_name, bill_month, code FROM paired WHERE code IS NOT NULL
    GROUP BY insurance_name, bill_month, code
    QUALIFY row_number() OVER (PARTITION BY insurance_name, bill_month ORDER BY count(DISTINCT pm_sk) DESC, code) = 1
)
SELECT r.*, alerted_claims / billed_claims AS rate, t.code AS top_code
FROM rates r
LEFT JOIN top_codes t ON r.insurance_name IS NOT DISTINCT FROM t.insurance_name AND r.bill_month = t.bill_month
