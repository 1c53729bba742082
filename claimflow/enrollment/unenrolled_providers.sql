-- The tax ids on a customer's claims that aren't enrolled for that customer.
WITH on_claims AS (
    SELECT cust_id, doc['billing_provider_taxid'] AS billing_provider_taxid,
        count(*) AS claims, max(created_at) AS last_claim_at
    FROM {{claim_documents}} WHERE cust_id IS NOT NULL AND doc['billing_provider_taxid'] <> ''
    GROUP BY ALL
)
SELECT c.*,
    EXISTS (SELECT * FROM enrollment e WHERE e.billing_provider_taxid = c.billing_provider_taxid) AS enrolled_elsewhere
FROM on_claims c ANTI JOIN enrollment USING (cust_id, billing_provider_taxid)
