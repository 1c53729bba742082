-- One user's sessions, except those that took a snapshot.
SELECT snapshot_id, pid, coalesce(state = 'active', false) AS is_active, state, application_name, query_text,
    state_change, query_start, backend_start
FROM db_sessions WHERE usename = 'analyst_a' AND pid <> observer_pid
