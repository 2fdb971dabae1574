-- Tables and views that recorded queries refer to, found by searching every text for every name of its database.
WITH objects AS (
  SELECT DISTINCT server_id, database_name, object_id, schema_name, object_name, object_type
  FROM index_partitions WHERE object_name <> ''),
found AS (
  SELECT o.*, q.query_id, nullif(q.object_id, 0) AS module_id, q.last_execution_time AS ran
  FROM objects o
  JOIN query_texts t USING (server_id, database_name)
  JOIN store_queries q USING (server_id, database_name, query_text_id)
  WHERE contains(lower(t.query_sql_text), lower(o.object_name))
    AND regexp_matches(lower(t.query_sql_text),
      '(^|[^\p{L}\p{Nd}_@#$])' || regexp_escape(lower(o.object_name)) || '($|[^\p{L}\p{Nd}_@#$])'))
SELECT server_id, database_name, object_id, schema_name, object_name, object_type,
       count(DISTINCT query_id) AS queries, count(DISTINCT module_id) AS modules, max(ran) AS last_execution_time
FROM found GROUP BY ALL
