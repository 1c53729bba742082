-- The open bills whose account was accepted.
SELECT * EXCLUDE (matched_queue) FROM {{reconcile_queues}} WHERE matched_queue = 'accepted'
