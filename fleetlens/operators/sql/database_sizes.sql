-- Per database of the latest catalog: state, data and log MB and the latest full and log backup with compressed size.
WITH latest AS (
  SELECT c.* FROM database_catalog c
  JOIN (SELECT server_id, max(snapshot_ts) AS m FROM database_catalog
        WHERE snapshot_ts <= TIMESTAMPTZ '2026-12-01 00:00:00+00' GROUP BY server_id) l
    ON c.server_id = l.server_id AND c.snapshot_ts = l.m),
newest AS (
  SELECT * FROM backup_history WHERE type IN ('D', 'L')
  QUALIFY row_number() OVER (PARTITION BY server_id, database_name, type
                             ORDER BY backup_finish_date DESC NULLS LAST, backup_set_id DESC) = 1),
b AS (
  SELECT server_id, database_name,
         max(CASE WHEN type = 'D' THEN backup_finish_date END) AS last_full_backup,
         max(CASE WHEN type = 'D' THEN compressed_backup_size END) AS full_b,
         max(CASE WHEN type = 'L' THEN backup_finish_date END) AS last_log_backup,
         max(CASE WHEN type = 'L' THEN compressed_backup_size END) AS log_b
  FROM newest GROUP BY ALL),
d AS (
  SELECT server_id, database_name, sum(size) / 128 AS data_size_mb, sum(space_used) / 128 AS data_used_mb
  FROM (SELECT DISTINCT * FROM file_io_stats WHERE type = 0 AND snapshot_ts <= TIMESTAMPTZ '2026-12-01 00:00:00+00')
  JOIN (SELECT server_id, max(snapshot_ts) AS snapshot_ts FROM file_io_stats
        WHERE type = 0 AND snapshot_ts <= TIMESTAMPTZ '2026-12-01 00:00:00+00' GROUP BY ALL) USING (server_id, snapshot_ts)
  GROUP BY ALL)
SELECT l.server_id, l.database_name, l.database_id, l.state_desc, l.recovery_model_desc, l.compatibility_level,
       CAST(d.data_size_mb AS DECIMAL(18,2)) AS data_size_mb, CAST(d.data_used_mb AS DECIMAL(18,2)) AS data_used_mb,
       CAST(round(CAST(l.log_size_bytes AS DECIMAL(38,6)) / 1048576, 2) AS DECIMAL(18,2)) AS log_size_mb,
       CASE WHEN upper(rtrim(l.state_desc)) = 'ONLINE'
            THEN CAST(round(CAST(l.log_used_bytes AS DECIMAL(38,6)) / 1048576, 2) AS DECIMAL(18,2)) END AS log_used_mb,
       b.last_full_backup, CAST(round(CAST(b.full_b AS DECIMAL(38,6)) / 1048576, 2) AS DECIMAL(18,2)) AS full_backup_mb,
       b.last_log_backup, CAST(round(CAST(b.log_b AS DECIMAL(38,6)) / 1048576, 2) AS DECIMAL(18,2)) AS log_backup_mb
FROM latest l LEFT JOIN b ON b.server_id = l.server_id AND b.database_name = l.database_name
LEFT JOIN d ON d.server_id = l.server_id AND d.database_name = l.database_name
