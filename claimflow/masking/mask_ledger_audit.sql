-- Ledger keys that can't stop a second export, match no claim, or have more entries than claims.
WITH counted AS (
    SELECT l.pat_acct, l.vx_carrier_claim_number, entries, count(pm_sk) AS claims
    FROM (SELECT pat_acct, vx_carrier_claim_number, count(*) AS entries FROM mask_ledger GROUP BY ALL) l
    LEFT JOIN {{claim_documents}} c
        ON c.pat_acct = l.pat_acct AND doc['vx_carrier_claim_number'] = l.vx_carrier_claim_number
    GROUP BY ALL
)
SELECT pat_acct, vx_carrier_claim_number,
    CASE WHEN pat_acct || vx_carrier_claim_number IS NULL THEN 'null_key' WHEN claims = 0 THEN 'no_claim'
         ELSE 'repeated' END AS finding,
    entries, claims
FROM counted WHERE entries > claims
