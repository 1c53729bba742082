-- All alerts with their null claim fields filled from the claim's document.
SELECT a.pm_sk, a.src_sk, a.pat_acct, a.note, a.code,
    coalesce(a.vx_carrier_lob, doc['vx_carrier_lob']) AS vx_carrier_lob,
    coalesce(a.work_comp_flag, nullif(doc['work_comp_flag'], '')) AS work_comp_flag,
    if(a.vx_carrier_lob IS NULL AND doc['vx_carrier_lob'] IS NOT NULL, 1, 0)
        + if(a.work_comp_flag IS NULL AND doc['work_comp_flag'] <> '', 1, 0) AS filled
FROM alerts a LEFT JOIN {{claim_documents}} c ON c.pm_sk = a.pm_sk
