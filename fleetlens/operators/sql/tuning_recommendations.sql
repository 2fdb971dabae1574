-- Per query, the plan that ran last against its cheapest other plan, where forcing that one would help.
WITH runtime AS (
  SELECT * FROM runtime_stats
  QUALIFY row_number() OVER (PARTITION BY server_id, database_name, runtime_stats_id ORDER BY snapshot_ts DESC) = 1),
per_plan AS (
  SELECT r.server_id, r.database_name, p.query_id, r.plan_id,
         sum(r.count_executions) AS executions,
         sum(CASE WHEN r.execution_type IN (3, 4) THEN r.count_executions ELSE 0 END) AS errors,
         sum(r.avg_cpu_time * r.count_executions)
           / nullif(sum(CASE WHEN r.avg_cpu_time IS NOT NULL THEN r.count_executions END), 0) AS cpu_avg,
         max(r.last_execution_time) AS last_run
  FROM runtime r JOIN query_plans p USING (server_id, database_name, plan_id)
  GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY server_id, database_name, query_id ORDER BY last_run DESC, plan_id DESC) AS newest
  FROM per_plan),
regressed AS (SELECT * FROM ranked WHERE newest = 1),
best AS (
  SELECT * FROM ranked WHERE newest > 1 AND cpu_avg IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY server_id, database_name, query_id ORDER BY cpu_avg, plan_id) = 1),
pair AS (
  SELECT g.server_id, g.database_name, g.query_id,
         g.plan_id AS reg_plan, b.plan_id AS rec_plan, g.executions AS reg_exec, b.executions AS rec_exec,
         g.errors AS reg_err, b.errors AS rec_err, g.cpu_avg AS reg_cpu, b.cpu_avg AS rec_cpu,
         coalesce(g.cpu_avg - b.cpu_avg > 0 AND (g.executions + b.executions) * (g.cpu_avg - b.cpu_avg) / 1e6 > 10, false)
           AS slower
  FROM regressed g JOIN best b USING (server_id, database_name, query_id))
SELECT server_id, database_name,
       CASE WHEN slower THEN printf('Average query CPU time changed from %.2fms to %.2fms', rec_cpu / 1000, reg_cpu / 1000)
            ELSE printf('Number of errors changed from %d to %d', rec_err, reg_err) END AS reason,
       CAST(round(greatest(CASE WHEN slower THEN 100 * (reg_cpu - rec_cpu) / reg_cpu ELSE 0 END,
                           CASE WHEN reg_err > rec_err THEN 100 * (reg_err - rec_err) / reg_err ELSE 0 END)) AS INTEGER) AS score,
       printf('exec sp_query_store_force_plan @query_id = %d, @plan_id = %d', query_id, rec_plan) AS script,
       query_id, reg_plan AS regressed_plan_id, rec_plan AS recommended_plan_id,
       reg_err AS regressed_plan_error_count, rec_err AS recommended_plan_error_count,
       reg_exec AS regressed_plan_execution_count, reg_cpu AS regressed_plan_cpu_time_average,
       rec_exec AS recommended_plan_execution_count, rec_cpu AS recommended_plan_cpu_time_average,
       (reg_exec + rec_exec) * (reg_cpu - rec_cpu) / 1000000 AS estimated_gain,
       CASE WHEN reg_err > rec_err THEN 'YES' ELSE 'NO' END AS error_prone
FROM pair
WHERE slower OR reg_err > rec_err
