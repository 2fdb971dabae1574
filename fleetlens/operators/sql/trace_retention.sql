-- Trace rows inside the 15-day retention period, plus undated rows.
SELECT * FROM trace_events
WHERE start_time IS NULL OR start_time >= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 15 DAY
