-- Blocked-process reports lasting at least 5 seconds.
SELECT server_id, event_name, event_time, database_name, duration, actions['session_id'] AS session_id,
       actions['client_app_name'] AS client_app_name, actions['client_hostname'] AS client_hostname,
       actions['username'] AS username, statement, payload FROM xevents
WHERE event_name = 'blocked_process_report' AND duration >= 5000000
