-- Wait counters accrued between consecutive snapshots of each server and wait type (resets restart from zero).
WITH s AS (
  SELECT server_id, wait_type, snapshot_ts, waiting_tasks_count, wait_time_ms, signal_wait_time_ms,
         lag(snapshot_ts) OVER w AS previous_snapshot_ts,
         lag(waiting_tasks_count) OVER w AS p_tasks, lag(wait_time_ms) OVER w AS p_wait,
         lag(signal_wait_time_ms) OVER w AS p_signal
  FROM wait_stats
  WINDOW w AS (PARTITION BY server_id, wait_type ORDER BY snapshot_ts)),
d AS (
  SELECT *, (waiting_tasks_count < p_tasks OR wait_time_ms < p_wait OR signal_wait_time_ms < p_signal) AS counters_reset
  FROM s WHERE previous_snapshot_ts IS NOT NULL)
SELECT server_id, wait_type, previous_snapshot_ts, snapshot_ts,
       (epoch_us(snapshot_ts) - epoch_us(previous_snapshot_ts)) / 1e6 AS interval_s,
       CASE WHEN counters_reset THEN waiting_tasks_count ELSE waiting_tasks_count - p_tasks END AS waiting_tasks_delta,
       CASE WHEN counters_reset THEN wait_time_ms ELSE wait_time_ms - p_wait END AS wait_time_ms_delta,
       CASE WHEN counters_reset THEN signal_wait_time_ms ELSE signal_wait_time_ms - p_signal END AS signal_wait_time_ms_delta,
       counters_reset
FROM d
