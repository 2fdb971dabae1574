-- Queries whose plans report a missing index.  DuckDB has no XML functions, so tags are found by pattern.
WITH plans AS (
  SELECT server_id, database_name, plan_id, query_id,
         max(list_max(CAST(regexp_extract_all(query_plan, '<MissingIndexGroup[^>]*\sImpact="([0-9.]+)"', 1) AS DOUBLE[]))) AS impact
  FROM query_plans WHERE query_plan LIKE '%</ShowPlanXML>' GROUP BY ALL),
runs AS (
  SELECT * FROM runtime_stats
  QUALIFY row_number() OVER (PARTITION BY server_id, database_name, runtime_stats_id ORDER BY snapshot_ts DESC, count_executions DESC) = 1)
SELECT server_id, database_name, query_id, count(DISTINCT plan_id) AS plan_count, sum(count_executions) AS executions,
       sum(coalesce(avg_cpu_time, 0) * count_executions / 1000) AS cpu_ms,
       sum(coalesce(avg_cpu_time, 0) * count_executions / 1000 * impact / 100) AS saved_cpu_ms, max(impact) AS max_impact
FROM runs JOIN plans USING (server_id, database_name, plan_id)
WHERE impact IS NOT NULL
GROUP BY ALL
