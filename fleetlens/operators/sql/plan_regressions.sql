-- All pairs of a query's runtime rows of the last 48 hours where a later, different plan ran over twice as slowly.
WITH rs AS (
  SELECT * FROM runtime_stats
  QUALIFY row_number() OVER (PARTITION BY server_id, database_name, runtime_stats_id ORDER BY snapshot_ts DESC) = 1),
r AS (
  SELECT rs.server_id, rs.database_name, p.query_id, rs.runtime_stats_id, rs.plan_id, i.start_time, rs.avg_duration
  FROM rs
  JOIN runtime_intervals i ON i.server_id = rs.server_id AND i.database_name = rs.database_name
                          AND i.runtime_stats_interval_id = rs.runtime_stats_interval_id
  JOIN query_plans p ON p.server_id = rs.server_id AND p.database_name = rs.database_name AND p.plan_id = rs.plan_id
  WHERE i.start_time > TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 48 HOUR)
SELECT a.server_id, a.database_name, a.query_id, t.query_sql_text,
       a.runtime_stats_id AS runtime_stats_id_1, a.plan_id AS plan_id_1, a.start_time AS interval_start_1,
       a.avg_duration AS avg_duration_1,
       b.runtime_stats_id AS runtime_stats_id_2, b.plan_id AS plan_id_2, b.start_time AS interval_start_2,
       b.avg_duration AS avg_duration_2
FROM r a
JOIN r b ON a.server_id = b.server_id AND a.database_name = b.database_name AND a.query_id = b.query_id
        AND b.start_time > a.start_time AND b.plan_id <> a.plan_id AND b.avg_duration > 2 * a.avg_duration
LEFT JOIN store_queries q ON q.server_id = a.server_id AND q.database_name = a.database_name AND q.query_id = a.query_id
LEFT JOIN query_texts t ON t.server_id = q.server_id AND t.database_name = q.database_name
                       AND t.query_text_id = q.query_text_id
