-- Plans that ran in the last hour, of queries that ever had more than one plan.
WITH rs AS (
  SELECT * FROM runtime_stats
  QUALIFY row_number() OVER (PARTITION BY server_id, database_name, runtime_stats_id ORDER BY snapshot_ts DESC) = 1),
multi AS (
  SELECT server_id, database_name, query_id FROM query_plans
  GROUP BY ALL HAVING count(DISTINCT plan_id) > 1)
SELECT DISTINCT p.server_id, p.database_name, p.query_id, p.plan_id, p.query_plan,
       p.last_compile_start_time, p.last_execution_time
FROM query_plans p
JOIN multi m ON m.server_id = p.server_id AND m.database_name = p.database_name AND m.query_id = p.query_id
WHERE EXISTS (SELECT 1 FROM rs WHERE rs.server_id = p.server_id AND rs.database_name = p.database_name
              AND rs.plan_id = p.plan_id
              AND rs.last_execution_time > TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 1 HOUR)
