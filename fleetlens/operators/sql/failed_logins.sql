-- Failed logins (trace class 20) per server, failing login (from the message, lower case), host,
-- application and UTC day; exact repeats of an event count once.
WITH events AS (SELECT DISTINCT * FROM trace_events WHERE event_class = 20)
SELECT server_id,
       lower(coalesce(nullif(regexp_extract(text_data, '(?i)login failed for user ''([^'']*)''', 1), ''), login_name))
         AS login,
       host_name, application_name, CAST(start_time AS DATE) AS day,
       count(*) AS failures, min(start_time) AS first_failure, max(start_time) AS last_failure
FROM events
GROUP BY ALL
