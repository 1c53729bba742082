-- What the claims say about each customer's enrolled tax ids.
SELECT * FROM {{providers_on_claims}} SEMI JOIN enrollment USING (billing_provider_taxid)
