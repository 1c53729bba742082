-- The rows of the enclosing statement's "encoded" table, with their content as the map "doc".
-- A repeated key has its last value, and content that is no JSON object gives null.
SELECT * EXCLUDE (doc_keys, doc_values),
    CASE WHEN len(doc_keys) = len(list_distinct(doc_keys)) THEN map(doc_keys, doc_values)
         ELSE map_from_entries([
             (k, list_reverse(doc_values)[list_position(list_reverse(doc_keys), k)])
             FOR k IN list_distinct(doc_keys)
         ]) END AS doc
FROM (
    SELECT * EXCLUDE (object), json_keys(object) AS doc_keys, json_extract_string(object, '$.*') AS doc_values
    FROM (
        SELECT *, if(json_valid(content) AND regexp_matches(content, '^\s*\{'), content, NULL) AS object
        FROM encoded
    )
)
