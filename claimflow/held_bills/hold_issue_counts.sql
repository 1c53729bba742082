-- Per customer and issue, the pending bills that it holds.
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS item_count
    FROM (
        SELECT id, cust_id, created_at, trim(unnest(string_split(holding_info, ';')), E' \t\n\f\r') AS item
        FROM raw_bills WHERE queue = 'pending' AND NOT processed
    )
    WHERE item <> ''
)
SELECT cust_id, regexp_replace(lower(item), '\d[\d.]*', '#', 'g') AS issue, count(DISTINCT id) AS bills,
    count(*) FILTER (item_count = 1) AS sole_issue_bills, min(created_at) AS oldest_created_at
FROM items GROUP BY ALL
