-- Partitions of named table indexes over 500 pages that are at least 5 % fragmented, with what to do.
SELECT server_id, database_name, schema_name, object_name AS table_name, index_name, partition_number, page_count,
       round(avg_fragmentation_in_percent) AS fragmentation_pct,
       CASE WHEN avg_fragmentation_in_percent < 30 THEN 'REORGANIZE' ELSE 'REBUILD' END AS action
FROM index_partitions
WHERE object_type = 'U' AND NOT is_ms_shipped AND index_name IS NOT NULL AND page_count > 500 AND avg_fragmentation_in_percent >= 5
