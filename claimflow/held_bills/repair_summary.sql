-- Bills, accounts and each kind of fix, per holding flag after the repairs.
SELECT holding_flag, count(*) AS bills, count(DISTINCT pat_acct) AS accounts,
    count(*) FILTER (facility_outcome = 'fixed') AS facility_fixes,
    count(*) FILTER (city_outcome = 'fixed') AS city_fixes,
    count(*) FILTER (charge_outcome = 'fixed') AS charge_fixes,
    count(*) FILTER (city_outcome = 'failed') AS city_failures,
    count(*) FILTER (charge_outcome = 'rejected') AS rejections
FROM {{assessed_bills}} JOIN {{repair_held_bills}} USING (id)
GROUP BY ALL
