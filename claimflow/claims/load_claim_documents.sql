-- The most used document keys as typed columns.
WITH texts AS (
    SELECT pm_sk, doc, doc['total_charges'] AS total, doc['vx_date_of_loss'] AS loss,
        doc[if(doc['claim_type'] = '837P', 'LX01_service_date', 'LX001_service_date')] AS service
    FROM {{claim_documents}}
)
SELECT pm_sk, doc IS NOT NULL AS has_document, cardinality(doc)::INTEGER AS key_count, doc['claim_type'] AS form,
    if(regexp_full_match(total, '-?\d{1,12}(\.\d{1,2})?'), total, NULL)::DECIMAL(18, 2) AS total_charges,
    if(regexp_full_match(loss, '\d{8}'), try_strptime(loss, '%Y%m%d'), NULL)::DATE AS loss_date,
    if(regexp_full_match(service, '\d{8}'), try_strptime(service, '%Y%m%d'), NULL)::DATE AS first_service_date,
    coalesce(nullif(doc['vx_carrier_insured_state'], ''), doc['cms_7_insured_state']) AS insured_state
FROM texts
