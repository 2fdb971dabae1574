-- Per database, the 10 newest runtime rows of the last hour with their text.
WITH rs AS (
  SELECT * FROM runtime_stats
  QUALIFY row_number() OVER (PARTITION BY server_id, database_name, runtime_stats_id ORDER BY snapshot_ts DESC) = 1),
r AS (
  SELECT rs.server_id, rs.database_name, rs.runtime_stats_id, q.query_id, q.query_text_id, rs.plan_id,
         t.query_sql_text, rs.last_execution_time
  FROM rs
  JOIN query_plans p ON p.server_id = rs.server_id AND p.database_name = rs.database_name AND p.plan_id = rs.plan_id
  JOIN store_queries q ON q.server_id = p.server_id AND q.database_name = p.database_name AND q.query_id = p.query_id
  JOIN query_texts t ON t.server_id = q.server_id AND t.database_name = q.database_name AND t.query_text_id = q.query_text_id
  WHERE rs.last_execution_time > TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 1 HOUR)
SELECT *, CAST(row_number() OVER (PARTITION BY server_id, database_name
                                  ORDER BY last_execution_time DESC, runtime_stats_id DESC) AS INTEGER) AS rank
FROM r
QUALIFY rank <= 10
