-- Sends and alerts that belong to no claim or disagree with theirs.
WITH checked AS (
    SELECT 'billing' AS source, * FROM billing UNION ALL BY NAME SELECT 'alerts' AS source, * FROM alerts
), claims AS (
    SELECT * EXCLUDE (doc, content),
        if(regexp_full_match(doc['total_charges'], '-?\d{1,12}(\.\d{1,2})?'), doc['total_charges'], NULL)::DECIMAL(18, 2)
            AS total
    FROM {{claim_documents}}
), found AS (
    SELECT source, r.pm_sk, r.created_at, unnest([
        CASE WHEN r.pm_sk IS NULL THEN 'no_key' WHEN c.pm_sk IS NULL THEN 'unknown_claim'
             WHEN source = 'alerts' AND b.pm_sk IS NULL THEN 'never_billed' END,
        if(r.src_sk <> c.src_sk, 'src_sk', NULL), if(r.cust_id <> c.cust_id, 'cust_id', NULL),
        if(r.pat_acct <> c.pat_acct, 'pat_acct', NULL), if(r.claim_num <> c.claim_num, 'claim_num', NULL),
        if(r.insurance_name <> c.insurance_name, 'insurance_name', NULL), if(r.charges <> total, 'charges', NULL)
    ]) AS problem
    FROM checked r
    LEFT JOIN claims c ON c.pm_sk = r.pm_sk
    LEFT JOIN (SELECT DISTINCT pm_sk FROM billing) b ON b.pm_sk = r.pm_sk
)
SELECT source, pm_sk, problem, count(*) AS bad_rows, min(created_at) AS first_seen
FROM found WHERE problem IS NOT NULL GROUP BY ALL
