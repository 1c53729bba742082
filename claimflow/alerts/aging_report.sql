-- The billing desk's open alerts among the enclosing statement's "reported_alerts".
WITH recent AS (
    SELECT *,
        count(*) FILTER (NOT processed) OVER (PARTITION BY note) AS open_alike,
        count(*) OVER (PARTITION BY note) AS all_alike,
        (SELECT max(b.created_at)::DATE FROM billing b WHERE b.pm_sk = a.pm_sk) AS bill_date
    FROM reported_alerts a
    WHERE DATE '2022-01-21' - effective_date < 365
)
SELECT effective_date, pm_sk, src_sk, cust_id,
    concat('"', pat_acct, '"') AS pat_acct,
    concat('"', claim_num, '"') AS claim_num,
    concat('$', round(charges)::BIGINT) AS charges,
    concat('"', policy_number, '"') AS policy_number,
    claim_type, insurance_name, patient_name, vx_carrier_lob,
    if(work_comp_flag = 'Y', 'T', 'F') AS work_comp_flag,
    note AS response, code, 'N' AS processed,
    if(NOT r.processed, open_alike || ' of ' || all_alike, NULL) AS not_done,
    processed_at::DATE AS processed_at, assigned, bill_date,
    if(effective_date > bill_date, 'N', 'Y') AS bill_sent_after,
    if(NOT r.processed, DATE '2022-01-21' - bill_date, NULL)::INTEGER AS aging
FROM recent r
WHERE r.processed IS NOT TRUE AND assigned ILIKE '%billing desk%'
