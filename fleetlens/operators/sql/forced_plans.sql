-- Forced plans with executions, failed executions (types 3 and 4) and other plans' executions of the
-- same query over runtime rows last executed in the 7 days before the reporting point, and a status.
WITH runtime AS (
  SELECT * FROM runtime_stats
  QUALIFY row_number() OVER (PARTITION BY server_id, database_name, runtime_stats_id ORDER BY snapshot_ts DESC) = 1),
recent AS (
  SELECT * FROM runtime WHERE last_execution_time > TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 7 DAY),
usage AS (
  SELECT server_id, database_name, plan_id, sum(count_executions) AS executions,
         sum(CASE WHEN execution_type IN (3, 4) THEN count_executions ELSE 0 END) AS failed
  FROM recent GROUP BY ALL),
per_query AS (
  SELECT u.server_id, u.database_name, p.query_id, sum(u.executions) AS query_executions
  FROM usage u JOIN query_plans p USING (server_id, database_name, plan_id) GROUP BY ALL),
rows AS (
  SELECT f.server_id, f.database_name, f.query_id, f.plan_id, f.last_compile_start_time,
         f.last_execution_time AS plan_last_execution_time,
         coalesce(u.executions, 0) AS executions, coalesce(u.failed, 0) AS failed_executions,
         coalesce(q.query_executions, 0) - coalesce(u.executions, 0) AS other_plan_executions
  FROM query_plans f
  LEFT JOIN usage u ON u.server_id = f.server_id AND u.database_name = f.database_name AND u.plan_id = f.plan_id
  LEFT JOIN per_query q ON q.server_id = f.server_id AND q.database_name = f.database_name AND q.query_id = f.query_id
  WHERE f.is_forced_plan)
SELECT *, CASE WHEN other_plan_executions > 0 THEN 'NOT HONORED' WHEN failed_executions > 0 THEN 'FAILING'
               WHEN executions = 0 THEN 'IDLE' ELSE 'OK' END AS status
FROM rows
