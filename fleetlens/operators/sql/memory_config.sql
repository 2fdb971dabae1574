-- Per server, memory settings with target and physical memory from the newest snapshot that has the settings.
WITH newest AS (
  SELECT server_id, max(snapshot_ts) AS snapshot_ts FROM memory_counters
  WHERE object_name = 'Configurations' AND snapshot_ts <= TIMESTAMPTZ '2026-12-01 00:00:00+00' GROUP BY server_id)
SELECT server_id, snapshot_ts,
       max(cntr_value) FILTER (counter_name LIKE 'min server memory (MB)%') AS min_server_mb,
       max(cntr_value) FILTER (counter_name LIKE 'max server memory (MB)%') AS max_server_mb,
       round(max(cntr_value) FILTER (object_name LIKE '%:Memory Manager' AND counter_name LIKE 'Target Server Memory%') / 1024.0, 2) AS target_mb,
       max(cntr_value) FILTER (counter_name LIKE 'physical_memory_mb%') AS physical_mb
FROM memory_counters JOIN newest USING (server_id, snapshot_ts)
GROUP BY server_id, snapshot_ts
