-- Per database, the 25 queries with the greatest total duration over overlapping runtime rows.
WITH rs AS (
  SELECT * FROM runtime_stats
  QUALIFY row_number() OVER (PARTITION BY server_id, database_name, runtime_stats_id ORDER BY snapshot_ts DESC) = 1),
pooled AS (
  SELECT w.server_id, w.database_name, w.plan_id, w.runtime_stats_interval_id, w.wait_category,
         min(i.start_time) AS interval_start, max(i.end_time) AS interval_end,
         sum(w.total_query_wait_time_ms) AS tot,
         sum(CASE WHEN w.avg_query_wait_time_ms <> 0 THEN w.total_query_wait_time_ms / w.avg_query_wait_time_ms END) AS n,
         sum(pow(w.stdev_query_wait_time_ms, 2) *
             CASE WHEN w.avg_query_wait_time_ms <> 0 THEN w.total_query_wait_time_ms / w.avg_query_wait_time_ms END) AS vn
  FROM query_waits w
  JOIN runtime_intervals i ON i.server_id = w.server_id AND i.database_name = w.database_name
                          AND i.runtime_stats_interval_id = w.runtime_stats_interval_id
  WHERE i.start_time <= TIMESTAMPTZ '2026-12-01 00:00:00+00' AND i.end_time >= TIMESTAMPTZ '2026-11-01 00:00:00+00'
  GROUP BY ALL),
pooled_waits AS (
  SELECT server_id, database_name, plan_id, runtime_stats_interval_id, wait_category, interval_start, interval_end,
         CASE WHEN n <> 0 THEN CAST(round(CAST(tot / n AS DECIMAL(38,9)), 2) AS DOUBLE) END AS avg_wait_ms,
         CASE WHEN n <> 0 THEN CAST(round(CAST(sqrt(vn / n) AS DECIMAL(38,9)), 2) AS DOUBLE) END AS stdev_wait_ms,
         CASE WHEN n <> 0 THEN CAST(round(CAST(n AS DECIMAL(38,9))) AS BIGINT) END AS wait_count
  FROM pooled),
usage AS (
  SELECT rs.server_id, rs.database_name, p.query_id,
         CAST(sum(rs.count_executions) AS BIGINT) AS execution_count,
         CAST(count(DISTINCT rs.plan_id) AS BIGINT) AS plan_count,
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
  JOIN query_plans p ON p.server_id = rs.server_id AND p.database_name = rs.database_name AND p.plan_id = rs.plan_id
  WHERE rs.first_execution_time <= TIMESTAMPTZ '2026-12-01 00:00:00+00'
    AND rs.last_execution_time >= TIMESTAMPTZ '2026-11-01 00:00:00+00'
  GROUP BY ALL),
wq AS (
  SELECT pw.server_id, pw.database_name, p.query_id, sum(pw.avg_wait_ms * pw.wait_count) AS w
  FROM pooled_waits pw
  JOIN query_plans p ON p.server_id = pw.server_id AND p.database_name = pw.database_name AND p.plan_id = pw.plan_id
  GROUP BY ALL)
SELECT u.server_id, u.database_name, u.query_id, q.object_id, u.execution_count, u.plan_count,
       u.total_duration_ms, u.total_cpu_ms, u.total_clr_ms, u.total_logical_reads_kb, u.total_logical_writes_kb,
       u.total_physical_reads_kb, u.total_memory_kb, u.total_tempdb_kb, u.total_log_kb, u.total_dop, u.total_rowcount,
       CAST(coalesce(wq.w, 0) AS DOUBLE) AS total_wait_ms,
       CAST(row_number() OVER (PARTITION BY u.server_id, u.database_name
                               ORDER BY u.total_duration_ms DESC NULLS LAST, u.query_id) AS INTEGER) AS rank
FROM usage u
LEFT JOIN store_queries q ON q.server_id = u.server_id AND q.database_name = u.database_name AND q.query_id = u.query_id
LEFT JOIN wq ON wq.server_id = u.server_id AND wq.database_name = u.database_name AND wq.query_id = u.query_id
QUALIFY rank <= 25
