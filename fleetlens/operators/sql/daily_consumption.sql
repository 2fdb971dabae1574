-- Per database and UTC day of last execution: executions, resource totals and query wait time.
WITH rs AS (
  SELECT * FROM runtime_stats
  QUALIFY row_number() OVER (PARTITION BY server_id, database_name, runtime_stats_id ORDER BY snapshot_ts DESC) = 1),
usage AS (
  SELECT server_id, database_name, CAST(timezone('UTC', last_execution_time) AS DATE) AS day,
         CAST(sum(count_executions) AS BIGINT) AS execution_count,
         round(sum(avg_duration * count_executions) * 0.001, 2) AS total_duration_ms,
         round(sum(avg_cpu_time * count_executions) * 0.001, 2) AS total_cpu_ms,
         round(sum(avg_clr_time * count_executions) * 0.001, 2) AS total_clr_ms,
         round(sum(avg_logical_io_reads * count_executions) * 8, 2) AS total_logical_reads_kb,
         round(sum(avg_logical_io_writes * count_executions) * 8, 2) AS total_logical_writes_kb,
         round(sum(avg_physical_io_reads * count_executions) * 8, 2) AS total_physical_reads_kb,
         round(sum(avg_query_max_used_memory * count_executions) * 8, 2) AS total_memory_kb,
         round(sum(avg_tempdb_space_used * count_executions) * 8, 2) AS total_tempdb_kb,
         round(sum(avg_log_bytes_used * count_executions) / 1024, 2) AS total_log_kb,
         round(sum(avg_dop * count_executions), 0) AS total_dop,
         round(sum(avg_rowcount * count_executions), 0) AS total_rowcount
  FROM rs
  WHERE first_execution_time <= TIMESTAMPTZ '2026-12-01 00:00:00+00'
    AND last_execution_time >= TIMESTAMPTZ '2026-11-01 00:00:00+00'
  GROUP BY ALL),
waits AS (
  SELECT w.server_id, w.database_name, CAST(timezone('UTC', i.end_time) AS DATE) AS day,
         CAST(sum(w.total_query_wait_time_ms) AS BIGINT) AS total_wait_ms
  FROM query_waits w
  JOIN runtime_intervals i ON i.server_id = w.server_id AND i.database_name = w.database_name
                          AND i.runtime_stats_interval_id = w.runtime_stats_interval_id
  WHERE i.start_time <= TIMESTAMPTZ '2026-12-01 00:00:00+00' AND i.end_time >= TIMESTAMPTZ '2026-11-01 00:00:00+00'
  GROUP BY ALL)
SELECT u.server_id, u.database_name, u.day,
       CAST(u.day AS TIMESTAMP) AS bucket_start, CAST(u.day AS TIMESTAMP) + INTERVAL 1 DAY AS bucket_end,
       u.execution_count, u.total_duration_ms, u.total_cpu_ms, u.total_clr_ms, u.total_logical_reads_kb,
       u.total_logical_writes_kb, u.total_physical_reads_kb, u.total_memory_kb, u.total_tempdb_kb, u.total_log_kb,
       u.total_dop, u.total_rowcount, coalesce(w.total_wait_ms, 0) AS total_wait_ms
FROM usage u LEFT JOIN waits w ON w.server_id = u.server_id AND w.database_name = u.database_name AND w.day = u.day
