-- How far each database could be restored if backup files older than 720 hours were gone.
WITH old AS (
  SELECT server_id, lower(physical_device_name) AS file FROM backup_history
  WHERE regexp_matches(lower(physical_device_name), '\.(bak|trn)$') GROUP BY ALL
  HAVING count(*) FILTER (WHERE backup_finish_date >= TIMESTAMPTZ '2026-11-01 00:00:00+00') = 0),
sets AS (
  SELECT b.server_id, database_name, backup_set_id, max(type) AS type, max(backup_finish_date) AS finish,
         bool_or(physical_device_name IS NULL OR old.file IS NOT NULL) AS broken
  FROM backup_history b LEFT JOIN old ON old.server_id = b.server_id AND old.file = lower(physical_device_name) GROUP BY ALL
  HAVING max(backup_finish_date) <= TIMESTAMPTZ '2026-12-01 00:00:00+00' AND NOT bool_or(coalesce(is_copy_only, false))),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY server_id, database_name ORDER BY finish, backup_set_id) AS n FROM sets),
fulls AS (
  SELECT server_id, database_name, max(n) AS n FROM placed WHERE type = 'D' AND NOT broken GROUP BY ALL),
starts AS (
  SELECT f.server_id, f.database_name, greatest(f.n, coalesce((
    SELECT max(i.n) FROM placed i
    WHERE i.server_id = f.server_id AND i.database_name = f.database_name AND i.type = 'I' AND NOT i.broken AND i.n > f.n
      AND NOT EXISTS (SELECT 1 FROM placed d WHERE d.server_id = f.server_id AND d.database_name = f.database_name
                      AND d.type = 'D' AND d.n > f.n AND d.n < i.n)), 0)) AS n
  FROM fulls f),
logs AS (
  SELECT p.*, s.n AS start_n, bool_or(p.broken AND p.n > s.n) OVER (PARTITION BY p.server_id, p.database_name ORDER BY p.n) AS cut
  FROM placed p JOIN starts s USING (server_id, database_name) WHERE p.type = 'L' OR p.n = s.n),
ends AS (
  SELECT server_id, database_name, max(finish) AS until FROM logs WHERE n = start_n OR (n > start_n AND NOT cut) GROUP BY ALL)
SELECT server_id, database_name, any_value(until) AS recoverable_until, max(finish) AS last_backup_at,
       count(*) FILTER (WHERE broken) AS broken_sets
FROM sets LEFT JOIN ends USING (server_id, database_name)
GROUP BY server_id, database_name
