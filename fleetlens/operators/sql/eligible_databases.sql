-- Online user databases with the query store on, from the latest catalog snapshot.
WITH latest AS (
  SELECT c.* FROM database_catalog c
  JOIN (SELECT server_id, max(snapshot_ts) AS m FROM database_catalog
        WHERE snapshot_ts <= TIMESTAMPTZ '2026-12-01 00:00:00+00' GROUP BY server_id) l
    ON c.server_id = l.server_id AND c.snapshot_ts = l.m)
SELECT DISTINCT server_id, database_name, database_id
FROM latest
WHERE database_id > 4 AND upper(rtrim(state_desc)) = 'ONLINE' AND is_query_store_on
