-- The feed's alert lines, each with its section's team and its file's date.
WITH lines AS (
    SELECT *, regexp_matches(line, '^\s+\d{7}') AS is_alert, regexp_extract(file_name, '\d+') AS stamp
    FROM inbox_lines WHERE folder = 'alerts'
), sectioned AS (
    SELECT *,
        last_value(if(is_alert, NULL, trim(line, E' \t\n\f\r')) IGNORE NULLS)
            OVER (PARTITION BY file_name ORDER BY line_no) AS assigned,
        if(length(stamp) = 8, try_strptime(stamp, '%Y%m%d')::DATE, NULL) AS effective_date,
        [trim(id, E' \t\n\f\r') FOR id IN string_split(split_part(line, '-', 1), ',')] AS ids,
        regexp_replace(
            trim(replace(substr(line, strpos(line, '-')), '-', ''), E' \t\n\f\r'), '\s+>\s+', ' - ', 'g'
        ) AS message
    FROM lines
), checked AS (
    SELECT *,
        coalesce(
            effective_date IS NOT NULL AND contains(line, '-') AND len(ids) >= 3 AND contains(message, ' -')
            AND regexp_full_match(ids[1], '\d{1,18}') AND regexp_full_match(ids[2], '\d{1,18}'),
            false
        ) AS valid
    FROM sectioned WHERE is_alert
)
SELECT file_name, line_no, valid, effective_date, assigned,
    if(valid, ids[1], NULL)::BIGINT AS pm_sk,
    if(valid, ids[2], NULL)::BIGINT AS src_sk,
    if(valid, ids[3], NULL) AS pat_acct,
    if(valid, message, NULL) AS note,
    if(valid, '277-' || regexp_extract(message, '^(.*) -', 1), NULL) AS code
FROM checked
