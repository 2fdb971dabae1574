-- The de-duplicated runtime fact with plan, query, fingerprint and interval bounds.
WITH rs AS (
  SELECT * FROM runtime_stats
  QUALIFY row_number() OVER (PARTITION BY server_id, database_name, runtime_stats_id ORDER BY snapshot_ts DESC) = 1)
SELECT rs.server_id, rs.database_name, rs.runtime_stats_id, rs.plan_id, p.query_id, q.query_text_id, q.query_hash,
       rs.runtime_stats_interval_id, i.start_time AS interval_start, i.end_time AS interval_end, rs.execution_type,
       rs.count_executions, rs.first_execution_time, rs.last_execution_time, rs.avg_duration, rs.avg_cpu_time,
       rs.avg_clr_time, rs.avg_logical_io_reads, rs.avg_logical_io_writes, rs.avg_physical_io_reads, rs.avg_dop,
       rs.avg_query_max_used_memory, rs.avg_rowcount, rs.avg_log_bytes_used, rs.avg_tempdb_space_used, rs.snapshot_ts
FROM rs
LEFT JOIN query_plans p ON p.server_id = rs.server_id AND p.database_name = rs.database_name AND p.plan_id = rs.plan_id
LEFT JOIN store_queries q ON q.server_id = p.server_id AND q.database_name = p.database_name AND q.query_id = p.query_id
LEFT JOIN runtime_intervals i ON i.server_id = rs.server_id AND i.database_name = rs.database_name
                             AND i.runtime_stats_interval_id = rs.runtime_stats_interval_id
