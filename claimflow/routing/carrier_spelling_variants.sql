-- Each spelling's most common neighbor within two edits, by comparing all pairs.
-- DuckDB counts edits in bytes, so this holds for ASCII names.
WITH spellings AS (
    SELECT upper(trim(insurance_name, E' \t\n\f\r')) AS spelling, count(*) AS claims
    FROM pre_billing WHERE spelling <> '' GROUP BY ALL
)
SELECT a.spelling, a.claims, b.spelling AS suggested, b.claims AS suggested_claims,
    levenshtein(a.spelling, b.spelling)::INTEGER AS distance
FROM spellings a JOIN spellings b ON b.claims > a.claims AND levenshtein(a.spelling, b.spelling) <= 2
QUALIFY row_number() OVER (PARTITION BY a.spelling ORDER BY b.claims DESC, b.spelling) = 1
