-- Each distinct trace event once, with the UTC day of its start.
SELECT DISTINCT *, CAST(timezone('UTC', start_time) AS DATE) AS event_date FROM trace_events
