-- The per-state fax table after merging in the last update of each state.
WITH stored AS (
    SELECT state, fax, created_at FROM routing_rules WHERE rule_set = 'state_fax' AND state IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY state ORDER BY rule_id DESC) = 1
), updates AS (
    SELECT f[1] AS state, right(replace(f[2], '-', ''), 10) AS number
    FROM (
        SELECT *, [trim(field, E' \t\n\f\r') FOR field IN string_split(line, '|')] AS f
        FROM inbox_lines WHERE folder = 'state_fax'
    )
    WHERE len(f) = 2 AND f[1] <> '' AND f[2] <> ''
    QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT *, 'kept' AS action FROM stored ANTI JOIN updates USING (state)
UNION ALL
SELECT state, concat_ws('-', number[1:3], number[4:6], right(number, 4)), TIMESTAMP '2022-01-21 12:00',
    if(state IN (SELECT state FROM stored), 'updated', 'inserted')
FROM updates
