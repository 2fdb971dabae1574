-- Online user databases in FULL or BULK_LOGGED recovery without a log backup in the last 24 hours.
WITH latest AS (
  SELECT c.* FROM database_catalog c
  JOIN (SELECT server_id, max(snapshot_ts) AS m FROM database_catalog
        WHERE snapshot_ts <= TIMESTAMPTZ '2026-12-01 00:00:00+00' GROUP BY server_id) l
    ON c.server_id = l.server_id AND c.snapshot_ts = l.m),
lastlog AS (
  SELECT server_id, database_name, max(backup_finish_date) AS last_log_backup FROM backup_history
  WHERE type = 'L' AND backup_finish_date <= TIMESTAMPTZ '2026-12-01 00:00:00+00' GROUP BY ALL)
SELECT l.server_id, l.database_name, l.recovery_model_desc, b.last_log_backup,
       CAST(floor((epoch_us(TIMESTAMPTZ '2026-12-01 00:00:00+00') - epoch_us(b.last_log_backup)) / 3600000000) AS BIGINT)
         AS hours_since_log_backup
FROM latest l LEFT JOIN lastlog b ON b.server_id = l.server_id AND b.database_name = l.database_name
WHERE l.database_id > 4 AND upper(rtrim(l.state_desc)) = 'ONLINE'
  AND upper(rtrim(l.recovery_model_desc)) IN ('FULL', 'BULK_LOGGED')
  AND (b.last_log_backup IS NULL OR b.last_log_backup <= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 24 HOUR)
