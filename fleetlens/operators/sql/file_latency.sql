-- Increases of every file's counters since its previous snapshot; after a restart, the counters themselves.
WITH rows AS (SELECT DISTINCT * FROM file_io_stats),
steps AS (
  SELECT *, lag(snapshot_ts) OVER w AS previous_ts, lag(num_of_reads) OVER w AS r, lag(num_of_writes) OVER w AS wr,
         lag(io_stall_read_ms) OVER w AS rs, lag(io_stall_write_ms) OVER w AS ws
  FROM rows WINDOW w AS (PARTITION BY server_id, database_id, file_id ORDER BY snapshot_ts)),
marked AS (
  SELECT *, num_of_reads < r OR num_of_writes < wr OR io_stall_read_ms < rs OR io_stall_write_ms < ws AS restarted
  FROM steps WHERE previous_ts IS NOT NULL),
increases AS (
  SELECT *, num_of_reads - if(restarted, 0, r) AS reads, num_of_writes - if(restarted, 0, wr) AS writes,
         io_stall_read_ms - if(restarted, 0, rs) AS read_stall_ms, io_stall_write_ms - if(restarted, 0, ws) AS write_stall_ms
  FROM marked)
SELECT server_id, database_id, file_id, snapshot_ts, previous_ts, database_name, physical_name, reads, writes,
       read_stall_ms, write_stall_ms, read_stall_ms / nullif(reads, 0) AS avg_read_stall_ms,
       write_stall_ms / nullif(writes, 0) AS avg_write_stall_ms, restarted
FROM increases
