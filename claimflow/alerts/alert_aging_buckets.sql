-- Each team's open alerts by age, with every claim's greatest charges counted once per bucket.
WITH aged AS (
    SELECT pm_sk, charges, nullif(lower(trim(assigned, E' \t\n\f\r')), '') AS team,
        DATE '2022-01-21' - effective_date AS age,
        CASE WHEN age IS NULL THEN 'unknown' WHEN age >= 365 THEN '365+' WHEN age >= 90 THEN '90-364'
             WHEN age >= 30 THEN '30-89' ELSE '0-29' END AS bucket
    FROM alerts WHERE NOT processed
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY team, bucket, pm_sk ORDER BY charges DESC NULLS LAST) AS place
    FROM aged
), totals AS (
    SELECT team, bucket, count(*) AS open_alerts, count(DISTINCT pm_sk) AS claims,
        coalesce(sum(charges) FILTER (place = 1 AND pm_sk IS NOT NULL), 0)::DECIMAL(28, 2) AS charges
    FROM ranked GROUP BY ALL
)
SELECT *, format('${:,}', round(charges)::BIGINT) AS charges_text FROM totals
