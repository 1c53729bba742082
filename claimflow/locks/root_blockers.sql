-- Per blocked session, a breadth-first search that carries the set of sessions reached so far.
WITH RECURSIVE steps AS (
    SELECT snapshot_id, pid, blocked_by FROM {{blockers_per_session}} WHERE len(blocked_by) > 0
), graphs AS (
    SELECT snapshot_id, map(list(pid), list(blocked_by)) AS graph FROM steps GROUP BY ALL
), levels AS (
    SELECT snapshot_id, pid, 1 AS depth, blocked_by AS frontier, []::BIGINT[] AS before FROM steps
    UNION ALL
    SELECT snapshot_id, pid, depth + 1,
        list_distinct([
            p FOR p IN flatten([graph[f] FOR f IN frontier]) IF NOT list_contains(before || frontier, p)
        ]),
        before || frontier
    FROM levels JOIN graphs USING (snapshot_id) WHERE len(frontier) > 0
), reached AS (
    SELECT r.*, s.pid IS NULL AS is_root
    FROM (SELECT snapshot_id, pid, depth, unnest(frontier) AS other FROM levels) r
    LEFT JOIN steps s ON s.snapshot_id = r.snapshot_id AND s.pid = r.other
)
SELECT snapshot_id, pid,
    first(other ORDER BY depth, other) FILTER (is_root) AS root_pid, min(depth) FILTER (is_root) AS depth,
    count(*) FILTER (other <> pid) AS upstream_sessions, bool_or(other = pid) AS deadlocked
FROM reached GROUP BY snapshot_id, pid
