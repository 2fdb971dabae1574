-- Page-latch waits on the first pages of the temp database.
SELECT server_id, snapshot_ts, session_id, t.*
FROM (SELECT server_id, snapshot_ts, session_id, unnest(tasks) AS t FROM sessions)
WHERE t.resource_description IN ('2:1:1', '2:1:2', '2:1:3') AND t.wait_type ILIKE 'PAGE%LATCH_%'
