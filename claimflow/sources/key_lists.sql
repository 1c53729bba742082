-- The keys that the lines of each inbox folder list.
SELECT DISTINCT folder, try_cast(regexp_extract(line, '^\d+') AS BIGINT) AS key
FROM inbox_lines
WHERE regexp_matches(line, '^\d{7,18}(\s|$)')
