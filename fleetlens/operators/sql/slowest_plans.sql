-- Per database, the 10 plans with the highest execution-weighted mean duration of the last hour.
WITH rs AS (
  SELECT * FROM runtime_stats
  QUALIFY row_number() OVER (PARTITION BY server_id, database_name, runtime_stats_id ORDER BY snapshot_ts DESC) = 1),
g AS (
  SELECT rs.server_id, rs.database_name, p.query_id, rs.plan_id,
         CAST(sum(rs.count_executions) AS BIGINT) AS execution_count,
         sum(rs.avg_duration * rs.count_executions) AS w,
         max(rs.last_execution_time) AS last_execution_time
  FROM rs
  JOIN query_plans p ON p.server_id = rs.server_id AND p.database_name = rs.database_name AND p.plan_id = rs.plan_id
  WHERE rs.last_execution_time > TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 1 HOUR
  GROUP BY ALL)
SELECT server_id, database_name, query_id, plan_id,
       CASE WHEN execution_count <> 0 THEN round(w / execution_count, 2) END AS avg_duration_us,
       execution_count, last_execution_time,
       CAST(row_number() OVER (PARTITION BY server_id, database_name
                               ORDER BY CASE WHEN execution_count <> 0 THEN w / execution_count END DESC NULLS LAST,
                                        plan_id) AS INTEGER) AS rank
FROM g
QUALIFY rank <= 10
