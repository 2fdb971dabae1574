-- The history after incremental loading: each distinct trace event once, with its UTC start day.
SELECT DISTINCT *, CAST(timezone('UTC', start_time) AS DATE) AS event_date FROM trace_events
