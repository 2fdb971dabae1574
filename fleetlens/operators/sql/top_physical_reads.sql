-- Per database, the 10 runtime rows of the last 24 hours' intervals with the most physical reads.
WITH rs AS (
  SELECT * FROM runtime_stats
  QUALIFY row_number() OVER (PARTITION BY server_id, database_name, runtime_stats_id ORDER BY snapshot_ts DESC) = 1),
r AS (
  SELECT rs.server_id, rs.database_name, rs.runtime_stats_id, q.query_id, rs.plan_id, t.query_sql_text,
         i.start_time AS interval_start, i.end_time AS interval_end,
         rs.avg_physical_io_reads, rs.avg_rowcount, rs.count_executions
  FROM rs
  JOIN runtime_intervals i ON i.server_id = rs.server_id AND i.database_name = rs.database_name
                          AND i.runtime_stats_interval_id = rs.runtime_stats_interval_id
  JOIN query_plans p ON p.server_id = rs.server_id AND p.database_name = rs.database_name AND p.plan_id = rs.plan_id
  JOIN store_queries q ON q.server_id = p.server_id AND q.database_name = p.database_name AND q.query_id = p.query_id
  JOIN query_texts t ON t.server_id = q.server_id AND t.database_name = q.database_name AND t.query_text_id = q.query_text_id
  WHERE i.start_time >= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 24 HOUR)
SELECT *, CAST(row_number() OVER (PARTITION BY server_id, database_name
                                  ORDER BY avg_physical_io_reads DESC NULLS LAST, runtime_stats_id) AS INTEGER) AS rank
FROM r
QUALIFY rank <= 10
