-- Per existing database (tempdb excluded) and backup type: backup sets finished in the 30 days up to
-- the reporting point, first and last finish, longest and mean gap in minutes, minutes since the newest.
WITH latest AS (
  SELECT c.* FROM database_catalog c
  JOIN (SELECT server_id, max(snapshot_ts) AS m FROM database_catalog
        WHERE snapshot_ts <= TIMESTAMPTZ '2026-12-01 00:00:00+00' GROUP BY server_id) l
    ON c.server_id = l.server_id AND c.snapshot_ts = l.m
  WHERE lower(c.database_name) <> 'tempdb'),
sets AS (
  SELECT server_id, database_name, type, backup_set_id, max(backup_finish_date) AS finished
  FROM backup_history b
  WHERE backup_finish_date IS NOT NULL
    AND backup_finish_date > TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 30 DAY
    AND backup_finish_date <= TIMESTAMPTZ '2026-12-01 00:00:00+00'
    AND EXISTS (SELECT 1 FROM latest l WHERE l.server_id = b.server_id AND l.database_name = b.database_name)
  GROUP BY ALL),
gaps AS (
  SELECT *, epoch_us(finished) - epoch_us(lag(finished) OVER (
           PARTITION BY server_id, database_name, type ORDER BY finished, backup_set_id)) AS gap_us
  FROM sets)
SELECT server_id, database_name, type AS backup_type, count(*) AS backups,
       min(finished) AS first_finish, max(finished) AS last_finish,
       CAST(floor(max(gap_us) / 60000000) AS BIGINT) AS max_gap_minutes,
       CASE WHEN count(*) > 1
            THEN (epoch_us(max(finished)) - epoch_us(min(finished))) / (count(*) - 1) / 60000000 END
         AS avg_gap_minutes,
       CAST(floor((epoch_us(TIMESTAMPTZ '2026-12-01 00:00:00+00') - epoch_us(max(finished))) / 60000000) AS BIGINT)
         AS minutes_since_last
FROM gaps GROUP BY server_id, database_name, type
