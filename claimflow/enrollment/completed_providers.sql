-- The enclosing statement's "providers" with fresh customer names and, where "to_fill", details from claims.
SELECT e.* EXCLUDE (to_fill) REPLACE (
    if(c.cust_id IS NULL, e.cust_name, c.cust_name) AS cust_name,
    coalesce(billing_provider_npi, if(to_fill, npis, NULL)) AS billing_provider_npi,
    coalesce(billing_provider_addr, if(to_fill, addresses, NULL)) AS billing_provider_addr,
    coalesce(billing_provider_phone, if(to_fill, phones, NULL)) AS billing_provider_phone
)
FROM providers e
LEFT JOIN customers c ON c.cust_id = e.cust_id
LEFT JOIN {{providers_on_claims}} p
    ON p.cust_id = e.cust_id AND p.billing_provider_taxid = e.billing_provider_taxid
