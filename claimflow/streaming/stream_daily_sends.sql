-- Daily counts and totals of bills sent per customer and channel.
SELECT created_at::DATE AS bill_date, cust_id, sending_method,
    count(*) AS sends, coalesce(sum(charges), 0)::DECIMAL(28, 2) AS charges
FROM billing WHERE created_at IS NOT NULL
GROUP BY ALL
