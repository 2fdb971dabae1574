-- Completed waits of latch, page, I/O, log, semaphore and worker kinds over 4000, lock waits over 15000.
WITH m AS (SELECT wait_type, min(wait_type_key) AS k FROM wait_stats GROUP BY wait_type),
b AS (SELECT map_from_entries(list((wait_type, k))) AS mk FROM m),
e AS (SELECT x.*, m.k AS wait_type_key FROM xevents x JOIN m ON m.wait_type = x.wait_type
      WHERE x.event_name = 'wait_completed')
SELECT server_id, event_name, event_time, database_name, duration, actions['session_id'] AS session_id,
       actions['client_app_name'] AS client_app_name, actions['client_hostname'] AS client_hostname,
       actions['username'] AS username, e.wait_type, e.wait_type_key
FROM e, b
WHERE (e.duration > 4000 AND (
         e.wait_type_key BETWEEN b.mk['LATCH_NL'] AND b.mk['LATCH_DT']
      OR e.wait_type_key BETWEEN b.mk['PAGELATCH_NL'] AND b.mk['PAGELATCH_DT']
      OR e.wait_type_key BETWEEN b.mk['PAGEIOLATCH_NL'] AND b.mk['PAGEIOLATCH_DT']
      OR e.wait_type_key BETWEEN b.mk['IO_COMPLETION'] AND b.mk['NETWORK_IO']
      OR e.wait_type_key BETWEEN b.mk['FCB_REPLICA_WRITE'] AND b.mk['WRITELOG']
      OR e.wait_type_key IN (b.mk['RESOURCE_SEMAPHORE'], b.mk['SOS_WORKER'], b.mk['CMEMTHREAD'],
                             b.mk['TRACEWRITE'], b.mk['RESOURCE_SEMAPHORE_MUTEX'])))
   OR (e.duration > 15000 AND e.wait_type_key <= b.mk['LCK_M_RX_X'])
