-- Least-squares line through each database's total size, and its value 90 days after the newest snapshot.
WITH sizes AS (
  SELECT server_id, database_name, snapshot_ts, sum(size) / 128 AS mb, epoch_us(snapshot_ts) / 86400e6 - 20000 AS day
  FROM (SELECT DISTINCT * FROM file_io_stats) GROUP BY ALL)
SELECT server_id, database_name, count(*) AS snapshots, arg_max(mb, snapshot_ts) AS current_mb,
       CASE WHEN count(*) > 1 THEN round(regr_slope(mb, day), 6) END AS growth_mb_per_day,
       CASE WHEN count(*) > 1 THEN regr_intercept(mb, day) + regr_slope(mb, day) * (max(day) + 90) END AS forecast_mb
FROM sizes GROUP BY ALL
