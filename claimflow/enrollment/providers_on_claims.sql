-- Per customer and tax id, the distinct names, NPIs, addresses and phones on its claims.
WITH details AS (
    SELECT cust_id, doc['billing_provider_taxid'] AS billing_provider_taxid,
        doc['billing_provider'] AS name, doc['billing_provider_npi'] AS npi,
        concat(doc['billing_provider_addr1'], ', ', doc['billing_provider_city'], ', ',
            doc['billing_provider_state'], ' ', doc['billing_provider_zip']) AS address,
        nullif(doc['billing_provider_phone'], '') AS phone
    FROM {{claim_documents}} WHERE cust_id IS NOT NULL
)
SELECT cust_id, billing_provider_taxid,
    string_agg(DISTINCT name, ';  ' ORDER BY name) AS names,
    string_agg(DISTINCT npi, '; ' ORDER BY npi) AS npis,
    string_agg(DISTINCT address, ';   ' ORDER BY address) AS addresses,
    string_agg(DISTINCT phone, '; ' ORDER BY phone) AS phones
FROM details
GROUP BY ALL
