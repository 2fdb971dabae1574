-- Every snapshot of database files with both reads and writes: size and traffic in GB, mean stalls, limits, related waits.
SELECT server_id, snapshot_ts, database_name, name || ' [' || type_desc || ']' AS logical_file_name,
       upper(physical_name[1:2]) AS drive, round(size_on_disk_bytes / 1073741824.0, 2) AS size_gb,
       io_stall_read_ms, num_of_reads, round(num_of_bytes_read / 1073741824.0, 1) AS gb_read,
       io_stall_read_ms // num_of_reads AS avg_read_stall_ms,
       CASE type WHEN 0 THEN 30 WHEN 1 THEN 5 ELSE 0 END AS max_recommended_read_stall_ms,
       io_stall_write_ms, num_of_writes, round(num_of_bytes_written / 1073741824.0, 1) AS gb_written,
       io_stall_write_ms // num_of_writes AS avg_write_stall_ms,
       CASE type WHEN 0 THEN 30 WHEN 1 THEN 2 ELSE 0 END AS max_recommended_write_stall_ms, physical_name,
       CASE WHEN type <> 1 AND lower(database_name) <> 'tempdb' THEN 'PAGEIOLATCH*' END AS read_related_wait,
       CASE WHEN type = 1 THEN 'WRITELOG' WHEN type = 0 AND lower(database_name) <> 'tempdb' THEN 'ASYNC_IO_COMPLETION' END AS write_related_wait,
       type_desc
FROM file_io_stats WHERE num_of_reads > 0 AND num_of_writes > 0
