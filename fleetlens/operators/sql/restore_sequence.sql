-- Newest full backup, newest differential after it, and all later log backups of every database.
WITH sets AS (
  SELECT server_id, database_name, backup_set_id, max(type) AS type, max(backup_finish_date) AS finish
  FROM backup_history GROUP BY ALL
  HAVING max(backup_finish_date) <= TIMESTAMPTZ '2026-12-01 00:00:00+00' AND NOT bool_or(coalesce(is_copy_only, false))),
placed AS (SELECT *, row_number() OVER (PARTITION BY server_id, database_name ORDER BY finish, backup_set_id) AS place FROM sets),
bases AS (SELECT server_id, database_name, max(place) AS base FROM placed WHERE type = 'D' GROUP BY ALL),
lasts AS (
  SELECT server_id, database_name, base, coalesce(max(place) FILTER (type = 'I' AND place > base), base) AS last
  FROM placed JOIN bases USING (server_id, database_name) GROUP BY server_id, database_name, base),
chain AS (
  SELECT *, row_number() OVER (PARTITION BY server_id, database_name ORDER BY place) AS step
  FROM placed JOIN lasts USING (server_id, database_name)
  WHERE place IN (base, last) OR (type = 'L' AND place > last))
SELECT DISTINCT server_id, database_name, step, backup_set_id, c.type, finish AS backup_finish_date, physical_device_name
FROM chain c JOIN backup_history USING (server_id, database_name, backup_set_id)
