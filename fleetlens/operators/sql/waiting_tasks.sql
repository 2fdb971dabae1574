-- Waiting tasks of user sessions that run a request.
SELECT server_id, snapshot_ts, session_id, t.exec_context_id, t.wait_duration_ms, t.wait_type, t.blocking_session_id,
       t.resource_description,
       CASE WHEN t.wait_type = 'CXPACKET' AND contains(t.resource_description, '=') THEN split_part(t.resource_description, '=', -1) END AS node_id,
       program_name, text, database_id, query_plan, cpu_time
FROM (SELECT *, unnest(tasks) AS t FROM sessions WHERE is_user_process AND coalesce(status, database_id::VARCHAR, cpu_time::VARCHAR) IS NOT NULL)
