-- Each awaited lock's session "w" with every other session "h" that has a lock on the same target.
WITH entries AS (
    SELECT * EXCLUDE (l), l.granted, l.locktype,
        json_array(l.db_id, l.relation_id, l.page_no, l.tuple_no, l.virtualxid, l.transactionid,
            l.classid, l.objid, l.objsubid)::VARCHAR AS target
    FROM (SELECT * EXCLUDE (locks), unnest(locks) AS l FROM db_sessions)
)
SELECT w, h FROM entries w JOIN entries h USING (snapshot_id, locktype, target)
WHERE NOT w.granted AND w.pid <> h.pid
