-- The listed claims' date of loss before and after it is set to the first service date.
SELECT pm_sk, doc['vx_date_of_loss'] AS old_value, doc['LX01_service_date'] AS new_value,
    len(list_distinct(list_append(map_keys(doc), 'vx_date_of_loss')))::INTEGER AS key_count
FROM {{claim_documents}}
WHERE doc IS NOT NULL AND pm_sk IN (SELECT key FROM {{key_lists}} WHERE folder = 'loss_dates')
