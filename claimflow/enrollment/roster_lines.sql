-- The lines of files that are named after a customer, split at pipes.
SELECT *, try_cast(regexp_extract(file_name, '\d{3}') AS BIGINT) AS cust_id,
    [trim(field, E' \t\n\f\r') FOR field IN string_split(line, '|')] AS f
FROM inbox_lines WHERE folder IN ('contacts', 'taxonomy', 'names') AND cust_id IS NOT NULL
