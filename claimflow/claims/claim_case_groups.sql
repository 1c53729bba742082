-- Each claim's case, found by passing every pm_sk on to all the higher claims that it can reach.
WITH RECURSIVE links AS (
    SELECT a.pm_sk AS origin, b.pm_sk FROM pre_billing a JOIN pre_billing b USING (cust_id, pat_acct)
    WHERE pat_acct <> ''
    UNION
    SELECT a.pm_sk, b.pm_sk FROM pre_billing a JOIN pre_billing b USING (insurance_name, claim_num)
    WHERE insurance_name <> '' AND claim_num <> ''
), reached AS (
    SELECT pm_sk, pm_sk AS label FROM pre_billing
    UNION
    SELECT l.pm_sk, r.label FROM reached r JOIN links l ON l.origin = r.pm_sk WHERE r.label < l.pm_sk
)
SELECT *, count(*) OVER (PARTITION BY case_id) AS case_claims
FROM (SELECT pm_sk, min(label) AS case_id FROM reached GROUP BY ALL)
