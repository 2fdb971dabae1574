-- Every database but tempdb: last full, differential and log backup finished in the last 30 days.
WITH latest AS (
  SELECT c.* FROM database_catalog c
  JOIN (SELECT server_id, max(snapshot_ts) AS m FROM database_catalog
        WHERE snapshot_ts <= TIMESTAMPTZ '2026-12-01 00:00:00+00' GROUP BY server_id) l
    ON c.server_id = l.server_id AND c.snapshot_ts = l.m),
b AS (
  SELECT server_id, database_name,
         max(CASE WHEN type = 'D' THEN backup_finish_date END) AS last_full_backup,
         max(CASE WHEN type = 'I' THEN backup_finish_date END) AS last_differential_backup,
         max(CASE WHEN type = 'L' THEN backup_finish_date END) AS last_log_backup
  FROM backup_history
  WHERE backup_finish_date > TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 30 DAY
  GROUP BY ALL)
SELECT l.server_id, l.database_name, l.recovery_model_desc, l.log_reuse_wait_desc, b.last_full_backup,
       b.last_differential_backup, b.last_log_backup, l.last_good_check
FROM latest l LEFT JOIN b ON b.server_id = l.server_id AND b.database_name = l.database_name
WHERE lower(l.database_name) <> 'tempdb'
