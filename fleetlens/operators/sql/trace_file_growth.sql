-- Data and log file auto-growth events.
SELECT server_id, event_class, event_sub_class, duration, start_time, end_time, spid, application_name, login_name, database_name, file_name, CASE WHEN event_class = 92 THEN 'Data File Auto Grow' ELSE 'Log File Auto Grow' END AS class_label FROM trace_events WHERE event_class IN (92, 93)
