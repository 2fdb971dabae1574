-- Per backup set and media file started in the last 14 days: timing, type label and size.
SELECT DISTINCT server_id, database_name, backup_set_id, physical_device_name, backup_start_date,
       CAST(hour(timezone('UTC', backup_start_date)) AS INTEGER) AS hour,
       CAST(timezone('UTC', backup_start_date) AS DATE) AS start_date,
       strftime(timezone('UTC', backup_start_date), '%H:%M:%S.%f') AS start_time,
       backup_finish_date,
       CAST(floor(epoch(backup_finish_date) / 60) - floor(epoch(backup_start_date) / 60) AS INTEGER) AS minutes_to_finish,
       CASE type WHEN 'D' THEN 'Database' WHEN 'L' THEN 'Log' END AS backup_type,
       CAST(round(CAST(backup_size AS DECIMAL(38,6)) / 1048576, 2) AS DECIMAL(18,2)) AS backup_size_mb
FROM backup_history
WHERE backup_start_date >= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 14 DAY
