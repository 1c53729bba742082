-- The details of both sessions of each contended lock.
SELECT w.snapshot_id, w.locktype,
    w.pid AS blocked_pid, w.usename AS blocked_user, w.query_text AS blocked_query,
    w.application_name AS blocked_application, w.xact_start AS blocked_xact_start,
    h.pid AS blocking_pid, h.usename AS blocking_user, h.query_text AS blocking_query,
    h.application_name AS blocking_application, h.xact_start AS blocking_xact_start
FROM {{contended_locks}}
