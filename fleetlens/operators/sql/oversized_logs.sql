-- Classify each online user database's log: secondary, unknown size, below threshold or oversized.
WITH latest AS (
  SELECT c.* FROM database_catalog c
  JOIN (SELECT server_id, max(snapshot_ts) AS m FROM database_catalog
        WHERE snapshot_ts <= TIMESTAMPTZ '2026-12-01 00:00:00+00' GROUP BY server_id) l
    ON c.server_id = l.server_id AND c.snapshot_ts = l.m),
c AS (
  SELECT server_id, database_name, log_size_bytes / 1048576 AS log_mb,
         CASE WHEN coalesce(is_hadr_enabled, false) AND is_primary_replica = false THEN 'SECONDARY_REPLICA'
              WHEN log_size_bytes IS NULL THEN 'UNKNOWN_SIZE'
              WHEN log_size_bytes / 1048576 < 5120 THEN 'BELOW_THRESHOLD'
              ELSE 'OVERSIZED' END AS finding,
         coalesce(upper(rtrim(recovery_model_desc)) <> 'SIMPLE', true) AS not_simple
  FROM latest WHERE database_id > 4 AND upper(rtrim(state_desc)) = 'ONLINE')
SELECT server_id, database_name, finding, log_mb, CASE WHEN finding = 'OVERSIZED' THEN not_simple END AS needs_log_backup
FROM c
