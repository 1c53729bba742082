-- Per claim and field that the edit files set: the deciding line, the value before, and the number of lines.
WITH edits AS (
    SELECT file_name, line_no, try_cast(f[1] AS BIGINT) AS pm_sk, f[2] AS target, f[3] AS field,
        array_to_string(f[4:], '|') AS value
    FROM (SELECT *, string_split(line, '|') AS f FROM inbox_lines WHERE folder = 'changes')
    WHERE regexp_matches(line, '^\d{1,18}\|(column\|(status|note)|document\|[^|]+)\|')
)
SELECT e.*,
    CASE WHEN target = 'document' THEN doc[field] WHEN field = 'status' THEN status ELSE note END AS old_value,
    count(*) OVER (PARTITION BY e.pm_sk, target, field) AS changes
FROM edits e JOIN {{claim_documents}} c ON c.pm_sk = e.pm_sk
WHERE target = 'column' OR doc IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY e.pm_sk, target, field ORDER BY file_name DESC, line_no DESC) = 1
