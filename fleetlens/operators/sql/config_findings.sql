-- Findings on user databases: FULL recovery, and store off (all names match the default pattern).
WITH latest AS (
  SELECT c.* FROM database_catalog c
  JOIN (SELECT server_id, max(snapshot_ts) AS m FROM database_catalog
        WHERE snapshot_ts <= TIMESTAMPTZ '2026-12-01 00:00:00+00' GROUP BY server_id) l
    ON c.server_id = l.server_id AND c.snapshot_ts = l.m)
SELECT DISTINCT server_id, database_name, 'FULL_RECOVERY' AS finding FROM latest
WHERE database_id > 4 AND upper(rtrim(recovery_model_desc)) = 'FULL'
UNION ALL
SELECT DISTINCT server_id, database_name, 'QUERY_STORE_OFF' AS finding FROM latest
WHERE database_id > 4 AND database_name ILIKE '%' AND is_query_store_on = false
