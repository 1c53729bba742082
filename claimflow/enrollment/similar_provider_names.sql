-- Pairs of one customer's provider names with similar trigram sets, by comparing all pairs.
WITH names AS (
    SELECT DISTINCT cust_id, trim(regexp_replace(upper(billing_provider), '\s+', ' ', 'g'), ' ') AS name
    FROM enrollment
), sets AS (
    SELECT *, list_distinct([substr(name, i, 3) FOR i IN range(1, length(name) - 1)]) AS grams
    FROM names WHERE length(name) >= 3
), pairs AS (
    SELECT cust_id, a.name AS name_a, b.name AS name_b,
        len(list_intersect(a.grams, b.grams)) AS shared, len(list_distinct(a.grams || b.grams)) AS together
    FROM sets a JOIN sets b USING (cust_id) WHERE a.name < b.name
)
SELECT cust_id, name_a, name_b, shared / together AS similarity FROM pairs WHERE 10 * shared >= 7 * together
