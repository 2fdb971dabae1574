-- Per server, the 10 plans with the highest execution-weighted mean CPU time, each with its statement.
WITH runtime AS (
  SELECT * FROM runtime_stats
  QUALIFY row_number() OVER (PARTITION BY server_id, database_name, runtime_stats_id ORDER BY snapshot_ts DESC) = 1),
per_plan AS (
  SELECT server_id, database_name, plan_id, CAST(sum(count_executions) AS BIGINT) AS execution_count,
         sum(avg_cpu_time * count_executions) AS cpu, sum(avg_duration * count_executions) AS elapsed,
         sum(avg_logical_io_reads * count_executions) AS reads
  FROM runtime GROUP BY ALL)
SELECT server_id, database_name, query_id, plan_id, query_sql_text AS statement_text, execution_count,
       round(cpu / nullif(execution_count, 0) / 1000, 2) AS avg_cpu_time_ms,
       round(elapsed / nullif(execution_count, 0) / 1000, 2) AS avg_elapsed_time_ms,
       round(reads / nullif(execution_count, 0), 2) AS avg_logical_reads,
       round(cpu / 1000, 2) AS total_cpu_time_ms,
       round(elapsed / 1000, 2) AS total_elapsed_time_ms,
       CAST(row_number() OVER (PARTITION BY server_id
                               ORDER BY round(cpu / nullif(execution_count, 0) / 1000, 2) DESC NULLS LAST,
                                        database_name, plan_id) AS INTEGER) AS rank
FROM per_plan
JOIN query_plans USING (server_id, database_name, plan_id)
JOIN store_queries USING (server_id, database_name, query_id)
JOIN query_texts USING (server_id, database_name, query_text_id)
QUALIFY rank <= 10
