-- Queries that ran with more than one distinct plan in the last hour.
WITH rs AS (
  SELECT * FROM runtime_stats
  QUALIFY row_number() OVER (PARTITION BY server_id, database_name, runtime_stats_id ORDER BY snapshot_ts DESC) = 1),
d AS (
  SELECT DISTINCT rs.server_id, rs.database_name, p.query_id, q.object_id, rs.plan_id
  FROM rs
  JOIN query_plans p ON p.server_id = rs.server_id AND p.database_name = rs.database_name AND p.plan_id = rs.plan_id
  JOIN store_queries q ON q.server_id = p.server_id AND q.database_name = p.database_name AND q.query_id = p.query_id
  WHERE rs.last_execution_time > TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 1 HOUR)
SELECT server_id, database_name, query_id, object_id, CAST(count(*) AS BIGINT) AS plan_count,
       string_agg(CAST(plan_id AS VARCHAR), ',' ORDER BY plan_id) AS plan_ids
FROM d
GROUP BY server_id, database_name, query_id, object_id
HAVING count(*) > 1
