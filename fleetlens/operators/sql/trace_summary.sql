-- Count of trace events per server, class, database, application and login.
SELECT server_id, event_class, database_name, application_name, login_name, CAST(count(*) AS BIGINT) AS event_count
FROM trace_events
GROUP BY ALL
