-- Each server's newest catalog export at or before the reporting point.
SELECT c.*
FROM database_catalog c
JOIN (SELECT server_id, max(snapshot_ts) AS snapshot_ts
      FROM database_catalog
      WHERE snapshot_ts <= TIMESTAMPTZ '2026-12-01 00:00:00+00'
      GROUP BY server_id) l
  ON c.server_id = l.server_id AND c.snapshot_ts = l.snapshot_ts
