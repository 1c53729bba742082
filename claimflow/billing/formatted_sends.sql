-- The sends with their fax printed as 555-555-0100.
SELECT *, concat(number[1:3], '-', number[4:6], '-', right(number, 4)) AS printed_fax
FROM (SELECT *, right(replace(fax, '-', ''), 10) AS number FROM billing)
