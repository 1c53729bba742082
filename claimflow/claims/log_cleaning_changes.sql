-- The distinct changes that cleaning the claim files calls for.
WITH changes AS (
    SELECT try_cast(vx_pm_sk AS BIGINT) AS pm_sk, unnest([
        ['document', 'pay_to_zip', pay_to_zip9],
        ['document', 'facility_zip', facility_zip9],
        ['document', 'vx_date_of_loss', if(outcome = 'clamp', service, NULL)],
        ['column', 'status', if(outcome = 'error', 'E', NULL)],
        ['column', 'note', if(outcome = 'error', 'accident date is much later than service date', NULL)]
    ]) AS change
    FROM {{cleaned_lines}} WHERE regexp_full_match(vx_pm_sk, '\d{1,18}')
)
SELECT DISTINCT DATE '2022-01-21' AS run_date, pm_sk, change[1] AS target, change[2] AS field, change[3] AS value
FROM changes WHERE change[3] IS NOT NULL
