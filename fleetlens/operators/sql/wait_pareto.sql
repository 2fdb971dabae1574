-- Per server, the wait types making up 95% of non-benign wait time in the latest wait snapshot.
WITH latest AS (
  SELECT w.* FROM wait_stats w
  JOIN (SELECT server_id, max(snapshot_ts) AS m FROM wait_stats
        WHERE snapshot_ts <= TIMESTAMPTZ '2026-12-01 00:00:00+00' GROUP BY server_id) l
    ON w.server_id = l.server_id AND w.snapshot_ts = l.m),
w AS (
  SELECT *, row_number() OVER (PARTITION BY server_id ORDER BY wait_time_ms DESC, wait_type) AS rn,
         sum(wait_time_ms) OVER (PARTITION BY server_id) AS total,
         coalesce(sum(wait_time_ms) OVER (PARTITION BY server_id ORDER BY wait_time_ms DESC, wait_type
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS prior
  FROM latest
  WHERE wait_type NOT IN (
    'BROKER_EVENTHANDLER',
    'BROKER_RECEIVE_WAITFOR',
    'BROKER_TASK_STOP',
    'BROKER_TO_FLUSH',
    'BROKER_TRANSMITTER',
    'CHECKPOINT_QUEUE',
    'CHKPT',
    'CLR_AUTO_EVENT',
    'CLR_MANUAL_EVENT',
    'CLR_SEMAPHORE',
    'CXCONSUMER',
    'DBMIRROR_DBM_EVENT',
    'DBMIRROR_EVENTS_QUEUE',
    'DBMIRROR_WORKER_QUEUE',
    'DBMIRRORING_CMD',
    'DIRTY_PAGE_POLL',
    'DISPATCHER_QUEUE_SEMAPHORE',
    'EXECSYNC',
    'FSAGENT',
    'FT_IFTS_SCHEDULER_IDLE_WAIT',
    'FT_IFTSHC_MUTEX',
    'HADR_CLUSAPI_CALL',
    'HADR_FILESTREAM_IOMGR_IOCOMPLETION',
    'HADR_LOGCAPTURE_WAIT',
    'HADR_NOTIFICATION_DEQUEUE',
    'HADR_TIMER_TASK',
    'HADR_WORK_QUEUE',
    'KSOURCE_WAKEUP',
    'LAZYWRITER_SLEEP',
    'LOGMGR_QUEUE',
    'MEMORY_ALLOCATION_EXT',
    'ONDEMAND_TASK_QUEUE',
    'PARALLEL_REDO_DRAIN_WORKER',
    'PARALLEL_REDO_LOG_CACHE',
    'PARALLEL_REDO_TRAN_LIST',
    'PARALLEL_REDO_WORKER_SYNC',
    'PARALLEL_REDO_WORKER_WAIT_WORK',
    'PREEMPTIVE_OS_FLUSHFILEBUFFERS',
    'PREEMPTIVE_XE_GETTARGETSTATE',
    'PVS_PREALLOCATE',
    'PWAIT_ALL_COMPONENTS_INITIALIZED',
    'PWAIT_DIRECTLOGCONSUMER_GETNEXT',
    'PWAIT_EXTENSIBILITY_CLEANUP_TASK',
    'QDS_PERSIST_TASK_MAIN_LOOP_SLEEP',
    'QDS_ASYNC_QUEUE',
    'QDS_CLEANUP_STALE_QUERIES_TASK_MAIN_LOOP_SLEEP',
    'QDS_SHUTDOWN_QUEUE',
    'REDO_THREAD_PENDING_WORK',
    'REQUEST_FOR_DEADLOCK_SEARCH',
    'RESOURCE_QUEUE',
    'SERVER_IDLE_CHECK',
    'SLEEP_BPOOL_FLUSH',
    'SLEEP_DBSTARTUP',
    'SLEEP_DCOMSTARTUP',
    'SLEEP_MASTERDBREADY',
    'SLEEP_MASTERMDREADY',
    'SLEEP_MASTERUPGRADED',
    'SLEEP_MSDBSTARTUP',
    'SLEEP_SYSTEMTASK',
    'SLEEP_TASK',
    'SLEEP_TEMPDBSTARTUP',
    'SNI_HTTP_ACCEPT',
    'SOS_WORK_DISPATCHER',
    'SP_SERVER_DIAGNOSTICS_SLEEP',
    'SQLTRACE_BUFFER_FLUSH',
    'SQLTRACE_INCREMENTAL_FLUSH_SLEEP',
    'SQLTRACE_WAIT_ENTRIES',
    'VDI_CLIENT_OTHER',
    'WAIT_FOR_RESULTS',
    'WAITFOR',
    'WAITFOR_TASKSHUTDOWN',
    'WAIT_XTP_RECOVERY',
    'WAIT_XTP_HOST_WAIT',
    'WAIT_XTP_OFFLINE_CKPT_NEW_LOG',
    'WAIT_XTP_CKPT_CLOSE',
    'XE_DISPATCHER_JOIN',
    'XE_DISPATCHER_WAIT',
    'XE_TIMER_EVENT')
    AND waiting_tasks_count > 0)
SELECT server_id, wait_type,
       CAST(((2 * 100 * CAST(wait_time_ms AS HUGEINT) + 1000) // (2 * 1000)) / 100.0 AS DECIMAL(16,2)) AS wait_s,
       CAST(((2 * 100 * CAST((wait_time_ms - signal_wait_time_ms) AS HUGEINT) + 1000) // (2 * 1000)) / 100.0 AS DECIMAL(16,2)) AS resource_s,
       CAST(((2 * 100 * CAST(signal_wait_time_ms AS HUGEINT) + 1000) // (2 * 1000)) / 100.0 AS DECIMAL(16,2)) AS signal_s,
       waiting_tasks_count AS wait_count,
       CAST(((2 * 100 * CAST(wait_time_ms * 100 AS HUGEINT) + total) // (2 * total)) / 100.0 AS DECIMAL(5,2)) AS percentage,
       CAST(((2 * 10000 * CAST(wait_time_ms AS HUGEINT) + (1000 * waiting_tasks_count)) // (2 * (1000 * waiting_tasks_count))) / 10000.0 AS DECIMAL(16,4)) AS avg_wait_s,
       CAST(((2 * 10000 * CAST((wait_time_ms - signal_wait_time_ms) AS HUGEINT) + (1000 * waiting_tasks_count)) // (2 * (1000 * waiting_tasks_count))) / 10000.0 AS DECIMAL(16,4)) AS avg_resource_s,
       CAST(((2 * 10000 * CAST(signal_wait_time_ms AS HUGEINT) + (1000 * waiting_tasks_count)) // (2 * (1000 * waiting_tasks_count))) / 10000.0 AS DECIMAL(16,4)) AS avg_signal_s,
       CAST(rn AS INTEGER) AS rank
FROM w
WHERE prior * 100 < total * 95
