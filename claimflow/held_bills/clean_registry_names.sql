-- Each registered provider's legal and other name, reduced to a base name.
WITH names AS (
    SELECT code AS npi, unnest(['legal', 'other']) AS kind, unnest([info, coalesce(other_name, '')]) AS name
    FROM code_sets WHERE code_set = 'npi'
), cut AS (
    SELECT npi, kind, {{stop_phrases}} AS phrases,
        regexp_split_to_array(
            regexp_replace(' ' || name || ' ', '[\s!-%''-/:-@\[-`{-~]+', ' ', 'g'),
            ' (DBA|INC|LLC|CO|CORP|CORPORATION|A CAMPUS OF|A COMPANY OF) '
        )[1] AS name
    FROM names
), bases AS (
    SELECT npi, kind, trim(regexp_replace(
        list_reduce([name] || phrases, lambda rest, phrase: replace(replace(rest, phrase || 'S', ''), phrase, '')),
        ' +', ' ', 'g'
    ), ' ') AS base
    FROM cut
)
SELECT npi, max(base) FILTER (kind = 'legal') AS legal_base, max(base) FILTER (kind = 'other') AS other_base
FROM bases GROUP BY ALL
