-- The enclosing statement's "unsummed" rows with their document's stated total and the sum of its lines.
WITH texts AS (
    SELECT *, [doc['total_charges']] || [
        e.value FOR e IN map_entries(doc)
        IF contains(e.key, 'LX') AND contains(e.key, 'charge') AND NOT contains(e.key, 'non_covered')
    ] AS written
    FROM unsummed
), numbers AS (
    SELECT *, [
        if(regexp_full_match(w, '-?\d{1,12}(\.\d{1,2})?'), w, NULL)::DECIMAL(18, 2) FOR w IN written
    ] AS amounts
    FROM texts
)
SELECT *, amounts[1] AS total,
    if(list_count(amounts[2:]) = len(amounts) - 1, coalesce(list_sum(amounts[2:]), 0), NULL)::DECIMAL(18, 2)
        AS line_sum
FROM numbers
