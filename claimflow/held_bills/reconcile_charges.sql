-- Whether the sum of the lines is adopted or the bill rejected, for each bill held over a wrong total.
WITH unsummed AS (
    SELECT id, doc FROM {{staged_bills}}
    WHERE contains(doc['holding_info'], '<>') AND contains(doc['holding_info'], 'sum of charges')
)
SELECT id, total AS old_total, line_sum,
    CASE WHEN total + line_sum IS NULL THEN 'invalid'
         WHEN line_sum < 0 OR line_sum > 0 AND total BETWEEN 0 AND 2 * line_sum THEN 'fixed'
         ELSE 'rejected' END AS outcome,
    if(outcome = 'fixed', line_sum::VARCHAR, NULL) AS new_total
FROM {{summed_rows}}
