-- The proper facility name of each bill that is held over it.
WITH held AS (
    SELECT id, doc['facility'] AS incoming_name, doc['facility_npi'] AS npi,
        upper(coalesce(array_to_string([p FOR p IN string_split(doc['facility'], '_') IF length(p) > 3], ' '), ''))
            AS probe
    FROM {{staged_bills}} WHERE contains(doc['holding_info'], 'facility name')
), overridden AS (
    SELECT id, code, info
    FROM held JOIN (SELECT * FROM code_sets WHERE code_set = 'facility_override') ON contains(incoming_name, code)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY code DESC) = 1
), kinds AS (
    SELECT id, phrase
    FROM held JOIN (
        SELECT unnest(phrases) AS phrase, generate_subscripts(phrases, 1) AS place
        FROM (SELECT {{stop_phrases}} AS phrases)
    ) ON contains(probe, phrase)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY length(phrase) DESC, place) = 1
), scored AS (
    SELECT *,
        len([w FOR w IN string_split(legal_base, ' ') IF contains(probe, w)]) AS legal_score,
        len([w FOR w IN string_split(other_base, ' ') IF contains(probe, w)]) AS other_score
    FROM held LEFT JOIN {{clean_registry_names}} USING (npi)
)
SELECT id, incoming_name,
    CASE WHEN code IS NOT NULL THEN info
         WHEN incoming_name IS NULL OR legal_base IS NULL THEN NULL
         ELSE trim(concat(if(other_base <> '' AND other_score > legal_score, other_base, legal_base), ' ', phrase))
    END AS resolved_name,
    if(resolved_name IS NULL, 'failed', 'fixed') AS outcome
FROM scored LEFT JOIN overridden USING (id) LEFT JOIN kinds USING (id)
