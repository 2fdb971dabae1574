-- Per database and query, executions over runtime rows of the last hour.
WITH rs AS (
  SELECT * FROM runtime_stats
  QUALIFY row_number() OVER (PARTITION BY server_id, database_name, runtime_stats_id ORDER BY snapshot_ts DESC) = 1)
SELECT rs.server_id, rs.database_name, p.query_id, CAST(sum(rs.count_executions) AS BIGINT) AS execution_count
FROM rs
JOIN query_plans p ON p.server_id = rs.server_id AND p.database_name = rs.database_name AND p.plan_id = rs.plan_id
WHERE rs.last_execution_time > TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 1 HOUR
GROUP BY rs.server_id, rs.database_name, p.query_id
