-- Per database, the 10 plans with the most wait time in intervals where they ran in the last hour.
WITH rs AS (
  SELECT * FROM runtime_stats
  QUALIFY row_number() OVER (PARTITION BY server_id, database_name, runtime_stats_id ORDER BY snapshot_ts DESC) = 1),
ran AS (
  SELECT DISTINCT server_id, database_name, plan_id, runtime_stats_interval_id FROM rs
  WHERE last_execution_time > TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 1 HOUR),
g AS (
  SELECT w.server_id, w.database_name, p.query_id, w.plan_id,
         CAST(sum(w.total_query_wait_time_ms) AS BIGINT) AS total_wait_ms
  FROM query_waits w
  JOIN ran r ON r.server_id = w.server_id AND r.database_name = w.database_name AND r.plan_id = w.plan_id
            AND r.runtime_stats_interval_id = w.runtime_stats_interval_id
  JOIN query_plans p ON p.server_id = w.server_id AND p.database_name = w.database_name AND p.plan_id = w.plan_id
  GROUP BY ALL)
SELECT *, CAST(row_number() OVER (PARTITION BY server_id, database_name
                                  ORDER BY total_wait_ms DESC NULLS LAST, plan_id) AS INTEGER) AS rank
FROM g
QUALIFY rank <= 10
