-- The alerts that edits hit, found by replaying each claim's edits one at a time.
WITH RECURSIVE steps AS (
    SELECT f[1]::BIGINT AS claim, f, row_number() OVER (PARTITION BY f[1]::BIGINT ORDER BY file_name, line_no) AS n
    FROM (SELECT *, string_split(line, '|') AS f FROM inbox_lines WHERE folder = 'reassign')
    WHERE len(f) = 5 AND regexp_full_match(f[1], '\d{1,18}')
), replay AS (
    SELECT pm_sk, src_sk, pat_acct, note, code, assigned AS old_assigned, assigned, 0 AS edits, 0::BIGINT AS done
    FROM alerts
    UNION ALL
    SELECT pm_sk, src_sk, pat_acct,
        if(assigned = f[2] AND f[4] <> '', f[4], note),
        if(assigned = f[2] AND f[5] <> '', f[5], code),
        old_assigned,
        if(assigned = f[2], f[3], assigned),
        if(assigned = f[2], edits + 1, edits),
        n
    FROM replay JOIN steps ON claim = pm_sk AND n = done + 1
)
SELECT * EXCLUDE (done) FROM replay
WHERE edits > 0 AND done = (SELECT max(n) FROM steps WHERE claim = pm_sk)
