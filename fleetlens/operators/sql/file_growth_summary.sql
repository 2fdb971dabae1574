-- Auto-growth events per server, database, file and UTC day: count, total and longest duration in ms.
SELECT server_id, database_name, file_name,
       CASE WHEN event_class = 92 THEN 'Data File Auto Grow' ELSE 'Log File Auto Grow' END AS class_label,
       CAST(timezone('UTC', start_time) AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS growth_events,
       sum(duration) / 1000 AS total_duration_ms,
       max(duration) / 1000 AS max_duration_ms,
       min(start_time) AS first_growth,
       max(start_time) AS last_growth
FROM trace_events
WHERE event_class IN (92, 93) AND start_time IS NOT NULL
GROUP BY ALL
