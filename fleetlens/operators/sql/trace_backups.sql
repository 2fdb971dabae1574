-- Backup events from the trace.
SELECT server_id, event_class, event_sub_class, duration, start_time, end_time, spid, application_name, login_name, database_name, text_data FROM trace_events WHERE event_class = 115 AND event_sub_class = 1
