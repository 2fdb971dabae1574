-- Log size, used MB and percent of online databases not in SIMPLE recovery.
WITH latest AS (
  SELECT c.* FROM database_catalog c
  JOIN (SELECT server_id, max(snapshot_ts) AS m FROM database_catalog
        WHERE snapshot_ts <= TIMESTAMPTZ '2026-12-01 00:00:00+00' GROUP BY server_id) l
    ON c.server_id = l.server_id AND c.snapshot_ts = l.m)
SELECT server_id, database_name, log_size_bytes / 1048576 AS log_size_mb, log_used_bytes / 1048576 AS log_used_mb,
       log_used_percent
FROM latest
WHERE upper(rtrim(state_desc)) = 'ONLINE' AND NOT coalesce(upper(rtrim(recovery_model_desc)) = 'SIMPLE', false)
