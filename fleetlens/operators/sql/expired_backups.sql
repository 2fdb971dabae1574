-- Backup files that the history names, older than 720 hours.
WITH files AS (
  SELECT server_id, physical_device_name AS file_path, max(backup_finish_date) AS modified_time
  FROM backup_history WHERE physical_device_name IS NOT NULL GROUP BY ALL
  HAVING max(backup_finish_date) IS NOT NULL)
SELECT server_id, file_path, lower(regexp_extract(file_path, '\.([^./\\]+)$', 1)) AS extension, modified_time,
       CAST(floor((epoch_us(TIMESTAMPTZ '2026-12-01 00:00:00+00') - epoch_us(modified_time)) / 3600000000) AS BIGINT)
         AS age_hours
FROM files
WHERE lower(regexp_extract(file_path, '\.([^./\\]+)$', 1)) IN ('bak', 'trn')
  AND modified_time < TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 720 HOUR
