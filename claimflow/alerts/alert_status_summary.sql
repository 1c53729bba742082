-- Alerts and their distinct complaints per day and state, for the billing desk and for the others.
SELECT if(assigned ILIKE '%billing desk%', 'own', 'others') AS side, effective_date, processed,
    count(*) AS bills, string_agg(DISTINCT note, ';   ' ORDER BY note) AS notes
FROM alerts WHERE assigned IS NOT NULL
GROUP BY ALL
