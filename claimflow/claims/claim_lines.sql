-- The lines of the claim files that hold a claim.
SELECT file_name, line_no, line AS text
FROM inbox_lines WHERE folder = 'claims' AND regexp_matches(line, '^\s{0,6}\{')
