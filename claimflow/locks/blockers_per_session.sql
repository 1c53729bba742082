-- Every session with the sorted pids of those that hold a lock it waits for.
WITH lists AS (
    SELECT w.snapshot_id, w.pid, list_sort(list(DISTINCT h.pid)) AS pids
    FROM {{contended_locks}} WHERE h.granted GROUP BY ALL
)
SELECT snapshot_id, pid, usename, query_text, coalesce(pids, []) AS blocked_by
FROM db_sessions LEFT JOIN lists USING (snapshot_id, pid)
