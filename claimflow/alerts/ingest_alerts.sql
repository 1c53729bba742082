-- The alerts table after inserting the feed's new alerts and enriching those of the day.
WITH feed AS (
    SELECT * FROM {{parse_alert_feed}} WHERE valid
), inserted AS (
    SELECT pm_sk, src_sk, pat_acct, note, code, TIMESTAMP '2022-01-21 12:00' AS created_at,
        true AS is_new, effective_date AS own_date, assigned AS own_team
    FROM feed ANTI JOIN alerts USING (pm_sk, src_sk, pat_acct, note, code)
    QUALIFY row_number() OVER (PARTITION BY pm_sk, src_sk, pat_acct, note, code ORDER BY file_name, line_no) = 1
), first_lines AS (
    SELECT * FROM feed QUALIFY row_number() OVER (PARTITION BY pm_sk ORDER BY file_name, line_no) = 1
), last_bills AS (
    SELECT * FROM billing
    QUALIFY row_number() OVER (PARTITION BY pm_sk ORDER BY created_at DESC NULLS LAST, bill_id DESC) = 1
), joined AS (
    SELECT a, f, b, c.doc,
        a.created_at::DATE = DATE '2022-01-21' AS is_today,
        is_today AND a.processed IS NULL AND f.pm_sk IS NOT NULL AND b.pm_sk IS NOT NULL AS opens,
        is_today AND c.pm_sk IS NOT NULL AS has_claim
    FROM (SELECT * FROM alerts UNION ALL BY NAME SELECT * FROM inserted) a
    LEFT JOIN first_lines f ON f.pm_sk = a.pm_sk
    LEFT JOIN last_bills b ON b.pm_sk = a.pm_sk
    LEFT JOIN {{claim_documents}} c ON c.pm_sk = a.pm_sk
)
SELECT a.pm_sk, a.src_sk,
    if(opens, b.cust_id, a.cust_id) AS cust_id,
    a.pat_acct,
    if(opens, b.claim_num, a.claim_num) AS claim_num,
    if(opens, b.charges, a.charges) AS charges,
    if(has_claim, doc['claim_type'], a.claim_type) AS claim_type,
    if(opens, b.patient_name, a.patient_name) AS patient_name,
    if(opens, b.policy_number, a.policy_number) AS policy_number,
    if(opens, b.insurance_name, a.insurance_name) AS insurance_name,
    if(has_claim, doc['vx_carrier_lob'], a.vx_carrier_lob) AS vx_carrier_lob,
    if(has_claim, nullif(doc['work_comp_flag'], ''), a.work_comp_flag) AS work_comp_flag,
    a.note, a.code,
    if(opens, if(a.is_new, a.own_date, f.effective_date), a.effective_date) AS effective_date,
    if(opens, false, a.processed) AS processed,
    a.processed_at,
    if(opens, if(a.is_new, a.own_team, f.assigned), a.assigned) AS assigned,
    a.created_at
FROM joined
