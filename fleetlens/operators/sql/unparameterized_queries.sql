-- All-time totals of fingerprints with more than one query id in a database.
WITH rs AS (
  SELECT * FROM runtime_stats
  QUALIFY row_number() OVER (PARTITION BY server_id, database_name, runtime_stats_id ORDER BY snapshot_ts DESC) = 1),
hashes AS (
  SELECT server_id, database_name, query_hash, CAST(count(DISTINCT query_id) AS BIGINT) AS query_id_count
  FROM store_queries GROUP BY ALL HAVING count(DISTINCT query_id) > 1),
tot AS (
  SELECT q.server_id, q.database_name, q.query_hash, CAST(sum(rs.count_executions) AS BIGINT) AS execution_count,
         sum(rs.avg_cpu_time * rs.count_executions) AS total_cpu,
         sum(rs.avg_duration * rs.count_executions) AS total_duration
  FROM rs
  JOIN query_plans p ON p.server_id = rs.server_id AND p.database_name = rs.database_name AND p.plan_id = rs.plan_id
  JOIN store_queries q ON q.server_id = p.server_id AND q.database_name = p.database_name AND q.query_id = p.query_id
  GROUP BY ALL)
SELECT h.server_id, h.database_name, h.query_hash, h.query_id_count,
       coalesce(t.execution_count, 0) AS execution_count, coalesce(t.total_cpu, 0.0) AS total_cpu,
       coalesce(t.total_duration, 0.0) AS total_duration
FROM hashes h LEFT JOIN tot t
  ON t.server_id = h.server_id AND t.database_name = h.database_name AND t.query_hash = h.query_hash
