-- Slow or failed completions, and slow statements (4 seconds).
SELECT server_id, event_name, event_time, database_name, duration, actions['session_id'] AS session_id,
       actions['client_app_name'] AS client_app_name, actions['client_hostname'] AS client_hostname,
       actions['username'] AS username, result, statement FROM xevents
WHERE (event_name IN ('rpc_completed', 'sql_batch_completed')
       AND (coalesce(duration >= 4000000, false) OR coalesce(upper(trim(result)) <> 'OK', false)))
   OR (event_name IN ('sp_statement_completed', 'sql_statement_completed') AND coalesce(duration >= 4000000, false))
