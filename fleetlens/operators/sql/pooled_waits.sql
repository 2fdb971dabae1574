-- Per plan, overlapping interval and wait category: pooled mean, deviation and count of waits.
WITH pooled AS (
  SELECT w.server_id, w.database_name, w.plan_id, w.runtime_stats_interval_id, w.wait_category,
         min(i.start_time) AS interval_start, max(i.end_time) AS interval_end,
         sum(w.total_query_wait_time_ms) AS tot,
         sum(CASE WHEN w.avg_query_wait_time_ms <> 0 THEN w.total_query_wait_time_ms / w.avg_query_wait_time_ms END) AS n,
         sum(pow(w.stdev_query_wait_time_ms, 2) *
             CASE WHEN w.avg_query_wait_time_ms <> 0 THEN w.total_query_wait_time_ms / w.avg_query_wait_time_ms END) AS vn
  FROM query_waits w
  JOIN runtime_intervals i ON i.server_id = w.server_id AND i.database_name = w.database_name
                          AND i.runtime_stats_interval_id = w.runtime_stats_interval_id
  WHERE i.start_time <= TIMESTAMPTZ '2026-12-01 00:00:00+00' AND i.end_time >= TIMESTAMPTZ '2026-11-01 00:00:00+00'
  GROUP BY ALL),
pooled_waits AS (
  SELECT server_id, database_name, plan_id, runtime_stats_interval_id, wait_category, interval_start, interval_end,
         CASE WHEN n <> 0 THEN CAST(round(CAST(tot / n AS DECIMAL(38,9)), 2) AS DOUBLE) END AS avg_wait_ms,
         CASE WHEN n <> 0 THEN CAST(round(CAST(sqrt(vn / n) AS DECIMAL(38,9)), 2) AS DOUBLE) END AS stdev_wait_ms,
         CASE WHEN n <> 0 THEN CAST(round(CAST(n AS DECIMAL(38,9))) AS BIGINT) END AS wait_count
  FROM pooled)
SELECT * FROM pooled_waits
