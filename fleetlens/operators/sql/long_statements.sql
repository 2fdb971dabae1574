-- Completed statements strictly longer than 10 seconds.
SELECT server_id, event_name, event_time, database_name, duration, actions['session_id'] AS session_id,
       actions['client_app_name'] AS client_app_name, actions['client_hostname'] AS client_hostname,
       actions['username'] AS username, statement FROM xevents
WHERE event_name = 'sql_statement_completed' AND duration > 10000000
