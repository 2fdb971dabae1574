-- Queries whose weighted mean duration of the last day is above that of the seven days before.
WITH newest AS (
  SELECT * FROM (SELECT DISTINCT * FROM runtime_stats)
  QUALIFY row_number() OVER (PARTITION BY server_id, database_name, runtime_stats_id ORDER BY snapshot_ts DESC) = 1),
periods AS (
  SELECT *, last_execution_time > TIMESTAMPTZ '2026-11-30 00:00:00+00' AS recent
  FROM newest JOIN (SELECT DISTINCT server_id, database_name, plan_id, query_id FROM query_plans) USING (server_id, database_name, plan_id)
  WHERE last_execution_time > TIMESTAMPTZ '2026-11-23 00:00:00+00' AND last_execution_time <= TIMESTAMPTZ '2026-12-01 00:00:00+00'
    AND avg_duration IS NOT NULL),
plans AS (
  SELECT server_id, database_name, query_id, plan_id,
         coalesce(sum(count_executions) FILTER (recent), 0) AS rn, coalesce(sum(count_executions) FILTER (NOT recent), 0) AS hn,
         coalesce(sum(avg_duration * count_executions) FILTER (recent), 0) AS rt,
         coalesce(sum(avg_duration * count_executions) FILTER (NOT recent), 0) AS ht
  FROM periods GROUP BY ALL)
SELECT server_id, database_name, query_id, sum(rn) AS recent_executions, sum(hn) AS history_executions,
       sum(rt) / sum(rn) / 1000 AS recent_mean_ms, sum(ht) / sum(hn) / 1000 AS history_mean_ms,
       (recent_mean_ms - history_mean_ms) * sum(rn) AS extra_ms, bool_or(rn > 0 AND hn = 0) AS has_new_plan
FROM plans GROUP BY ALL
HAVING sum(rn) > 0 AND sum(hn) > 0 AND sum(rt) / sum(rn) > sum(ht) / sum(hn)
