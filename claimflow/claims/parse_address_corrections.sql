-- The last usable address note per claim.
SELECT try_cast(regexp_extract(line, '\d+') AS BIGINT) AS pm_sk,
    regexp_extract(line, 'to add zip (.*?)[,)]', 1) AS zip,
    nullif(trim(regexp_extract(line, 'to change addr1 (?:to )?(.*?)[,)]', 1), E' \t\n\f\r'), '') AS addr1,
    nullif(trim(regexp_extract(line, 'to change city (?:to )?(.*?)[,)]', 1), E' \t\n\f\r'), '') AS city,
    nullif(trim(regexp_extract(line, 'to change state (?:to )?(.*?)[,)]', 1), E' \t\n\f\r'), '') AS state
FROM inbox_lines
WHERE folder = 'corrections' AND regexp_matches(line, '^I\d{7,18}\|.*to add zip .*[,)]')
QUALIFY row_number() OVER (
    PARTITION BY try_cast(regexp_extract(line, '\d+') AS BIGINT) ORDER BY file_name DESC, line_no DESC
) = 1
