-- Objects created (46), deleted (47) or altered (164): the begin row of each distinct event,
-- outside tempdb and except statistics (object type 21587).
WITH events AS (
  SELECT DISTINCT * FROM trace_events
  WHERE event_class IN (46, 47, 164) AND event_sub_class = 0
    AND coalesce(lower(database_name), '') <> 'tempdb' AND coalesce(object_type, 0) <> 21587)
SELECT server_id, database_name, object_id, object_name, object_type,
       CASE event_class WHEN 46 THEN 'Created' WHEN 47 THEN 'Deleted' WHEN 164 THEN 'Altered' END AS change,
       login_name, host_name, application_name, spid, start_time
FROM events
