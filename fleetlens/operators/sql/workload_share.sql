-- Per server, the 20 heaviest statements of the last day by CPU with their share of server totals.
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
g AS (
  SELECT rs.server_id, rs.database_name, q.object_id, substr(t.query_sql_text, 1, 1000) AS query_text,
         CAST(sum(rs.count_executions) AS BIGINT) AS execution_count,
         sum(rs.avg_duration * rs.count_executions) AS wd,
         sum(rs.avg_cpu_time * rs.count_executions) AS wc,
         sum(rs.avg_logical_io_reads * rs.count_executions) AS wr
  FROM rs
  JOIN dbs d ON d.server_id = rs.server_id AND d.database_name = rs.database_name
  JOIN runtime_intervals i ON i.server_id = rs.server_id AND i.database_name = rs.database_name
                          AND i.runtime_stats_interval_id = rs.runtime_stats_interval_id
  JOIN query_plans p ON p.server_id = rs.server_id AND p.database_name = rs.database_name AND p.plan_id = rs.plan_id
  JOIN store_queries q ON q.server_id = p.server_id AND q.database_name = p.database_name AND q.query_id = p.query_id
  JOIN query_texts t ON t.server_id = q.server_id AND t.database_name = q.database_name AND t.query_text_id = q.query_text_id
  WHERE i.start_time > TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 1 DAY
  GROUP BY ALL),
v AS (
  SELECT *, wd / 1e6 AS duration_s, wc / 1e6 AS cpu_s, CAST(trunc(wr) AS BIGINT) AS logical_reads FROM g),
s AS (
  SELECT *, sum(execution_count) OVER w AS te, sum(duration_s) OVER w AS td, sum(cpu_s) OVER w AS tc,
         sum(logical_reads) OVER w AS tr
  FROM v WINDOW w AS (PARTITION BY server_id))
SELECT server_id, database_name, object_id, query_text, execution_count,
       CASE WHEN te <> 0 THEN round(100.0 * execution_count / te, 2) ELSE 0 END AS execution_pct,
       duration_s, CASE WHEN td <> 0 THEN round(100 * duration_s / td, 2) ELSE 0 END AS duration_pct,
       cpu_s, CASE WHEN tc <> 0 THEN round(100 * cpu_s / tc, 2) ELSE 0 END AS cpu_pct,
       logical_reads, CASE WHEN tr <> 0 THEN round(100.0 * logical_reads / tr, 2) ELSE 0 END AS reads_pct,
       wd / execution_count / 1000 AS avg_duration_ms,
       CASE WHEN execution_count <> 0 THEN logical_reads // execution_count END AS avg_logical_reads,
       CAST(row_number() OVER (PARTITION BY server_id ORDER BY cpu_s DESC NULLS LAST, database_name, object_id NULLS FIRST,
                               query_text) AS INTEGER) AS rank
FROM s
QUALIFY rank <= 20
