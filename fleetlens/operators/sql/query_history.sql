-- Every runtime row of every query with the wait rows of the same plan and interval.
WITH rs AS (
  SELECT * FROM runtime_stats
  QUALIFY row_number() OVER (PARTITION BY server_id, database_name, runtime_stats_id ORDER BY snapshot_ts DESC) = 1)
SELECT rs.server_id, rs.database_name, p.query_id, rs.plan_id, rs.runtime_stats_id, rs.runtime_stats_interval_id,
       rs.execution_type, rs.count_executions, rs.avg_duration, rs.last_execution_time,
       w.wait_category, w.wait_category_desc, w.total_query_wait_time_ms
FROM rs
JOIN query_plans p ON p.server_id = rs.server_id AND p.database_name = rs.database_name AND p.plan_id = rs.plan_id
LEFT JOIN query_waits w ON w.server_id = rs.server_id AND w.database_name = rs.database_name
                       AND w.plan_id = rs.plan_id AND w.runtime_stats_interval_id = rs.runtime_stats_interval_id
