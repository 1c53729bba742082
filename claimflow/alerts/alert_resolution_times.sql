-- Mean, median and 90th percentile of the days to close an alert, per team and code.
WITH durations AS (
    SELECT nullif(lower(trim(assigned, E' \t\n\f\r')), '') AS team, code,
        list_sort(list((processed_at::DATE - effective_date)::INTEGER)) AS days
    FROM alerts WHERE processed AND processed_at::DATE >= effective_date
    GROUP BY ALL
)
SELECT team, code, len(days) AS closed_alerts, list_avg(days) AS mean_days,
    days[(len(days) + 1) // 2] AS median_days, days[(9 * len(days) + 9) // 10] AS p90_days
FROM durations
