-- Pages per table name and row count of its partitions, over all indexes.
SELECT server_id, database_name, object_name AS table_name, "rows" AS row_count, sum(total_pages) AS total_pages,
       sum(used_pages) AS used_pages, sum(total_pages - used_pages) AS unused_pages
FROM index_partitions
WHERE object_type = 'U' AND NOT is_ms_shipped AND object_name NOT ILIKE 'dt%' AND object_id > 255
GROUP BY ALL
