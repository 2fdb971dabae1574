-- Per database, fingerprint count and totals over the 7-day fingerprint statistics.
WITH latest AS (
  SELECT c.* FROM database_catalog c
  JOIN (SELECT server_id, max(snapshot_ts) AS m FROM database_catalog
        WHERE snapshot_ts <= TIMESTAMPTZ '2026-12-01 00:00:00+00' GROUP BY server_id) l
    ON c.server_id = l.server_id AND c.snapshot_ts = l.m),
dbs AS (
  SELECT DISTINCT server_id, database_name FROM latest
  WHERE database_id > 4 AND upper(rtrim(state_desc)) = 'ONLINE' AND is_query_store_on),
rs AS (
  SELECT * FROM runtime_stats
  QUALIFY row_number() OVER (PARTITION BY server_id, database_name, runtime_stats_id ORDER BY snapshot_ts DESC) = 1),
r AS (
  SELECT rs.*, i.start_time, i.end_time, q.query_id, q.query_hash
  FROM rs
  JOIN dbs d ON d.server_id = rs.server_id AND d.database_name = rs.database_name
  JOIN runtime_intervals i ON i.server_id = rs.server_id AND i.database_name = rs.database_name
                          AND i.runtime_stats_interval_id = rs.runtime_stats_interval_id
  JOIN query_plans p ON p.server_id = rs.server_id AND p.database_name = rs.database_name AND p.plan_id = rs.plan_id
  JOIN store_queries q ON q.server_id = p.server_id AND q.database_name = p.database_name AND q.query_id = p.query_id
  WHERE NOT q.is_internal_query AND i.start_time >= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 7 DAY),
agg AS (
  SELECT server_id, database_name, query_hash,
         CAST(count(DISTINCT query_id) AS BIGINT) AS query_id_count,
         CAST(sum(count_executions) AS BIGINT) AS n,
         CAST(sum(CAST(trunc(avg_duration * count_executions) AS BIGINT)) AS BIGINT) AS dur,
         CAST(sum(CAST(trunc(avg_cpu_time * count_executions) AS BIGINT)) AS BIGINT) AS cpu,
         CAST(sum(CAST(trunc(avg_logical_io_reads * count_executions) AS BIGINT)) AS BIGINT) AS lreads,
         CAST(sum(CAST(trunc(avg_physical_io_reads * count_executions) AS BIGINT)) AS BIGINT) AS preads,
         CAST(sum(CAST(trunc(avg_query_max_used_memory * count_executions) AS BIGINT)) AS BIGINT) AS mem,
         min(start_time) AS first_start, max(end_time) AS last_end
  FROM r GROUP BY ALL HAVING sum(count_executions) >= 1),
samples AS (
  SELECT q.server_id, q.database_name, q.query_hash,
         arg_min(t.query_sql_text, {'n': length(t.query_sql_text), 't': t.query_sql_text}) AS txt
  FROM store_queries q
  JOIN dbs d ON d.server_id = q.server_id AND d.database_name = q.database_name
  JOIN query_texts t ON t.server_id = q.server_id AND t.database_name = q.database_name
                    AND t.query_text_id = q.query_text_id
  GROUP BY ALL),
stats AS (
  SELECT a.server_id, a.database_name, a.query_hash, a.query_id_count, a.n AS execution_count,
         a.dur // 1000 AS total_duration_ms, a.dur / (a.n * 1000.0) AS avg_duration_ms,
         a.cpu // 1000 AS total_cpu_ms, a.cpu / (a.n * 1000.0) AS avg_cpu_ms,
         a.lreads AS total_logical_reads, a.lreads / a.n AS avg_logical_reads,
         a.preads AS total_physical_reads, a.mem AS total_memory, a.mem / a.n AS avg_memory,
         a.first_start, a.last_end,
         substr(s.txt, 1, 1000) AS text_sample,
         substr(trim(translate(s.txt, chr(13) || chr(10) || chr(9), '   ')), 1, 1000) AS text_clean
  FROM agg a LEFT JOIN samples s
    ON s.server_id = a.server_id AND s.database_name = a.database_name AND s.query_hash = a.query_hash)
SELECT server_id, database_name, CAST(count(DISTINCT query_hash) AS BIGINT) AS unique_query_hashes,
       CAST(sum(query_id_count) AS BIGINT) AS total_query_ids, CAST(sum(execution_count) AS BIGINT) AS total_executions,
       CAST(sum(total_cpu_ms) AS BIGINT) AS total_cpu_ms, CAST(sum(total_duration_ms) AS BIGINT) AS total_duration_ms,
       CAST(sum(total_memory) AS BIGINT) AS total_memory
FROM stats GROUP BY server_id, database_name
