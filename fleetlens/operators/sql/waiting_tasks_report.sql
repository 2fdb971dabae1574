-- Sessions that others wait for and that wait for none, with all that wait behind them.
WITH RECURSIVE waits AS (
  SELECT server_id, snapshot_ts, session_id, task.blocking_session_id AS blocker, max(task.wait_duration_ms) AS ms
  FROM (SELECT server_id, snapshot_ts, session_id, unnest(tasks) AS task FROM sessions)
  WHERE task.blocking_session_id <> session_id GROUP BY ALL),
heads AS (
  SELECT DISTINCT server_id, snapshot_ts, blocker AS head FROM waits b
  WHERE NOT EXISTS (SELECT 1 FROM waits w WHERE w.server_id = b.server_id AND w.snapshot_ts = b.snapshot_ts AND w.session_id = b.blocker)),
behind AS (
  SELECT server_id, snapshot_ts, head, head AS session_id FROM heads
  UNION
  SELECT b.server_id, b.snapshot_ts, b.head, w.session_id
  FROM behind b JOIN waits w ON w.server_id = b.server_id AND w.snapshot_ts = b.snapshot_ts AND w.blocker = b.session_id)
SELECT b.server_id, b.snapshot_ts, b.head AS session_id,
       (SELECT max(program_name) FROM sessions s WHERE s.server_id = b.server_id AND s.snapshot_ts = b.snapshot_ts AND s.session_id = b.head) AS program_name,
       (SELECT max(login_name) FROM sessions s WHERE s.server_id = b.server_id AND s.snapshot_ts = b.snapshot_ts AND s.session_id = b.head) AS login_name,
       count(DISTINCT w.session_id) FILTER (w.blocker = b.head) AS blocked_directly,
       count(DISTINCT w.session_id) AS blocked_total, max(w.ms) AS longest_wait_ms
FROM behind b JOIN waits w USING (server_id, snapshot_ts, session_id)
GROUP BY b.server_id, b.snapshot_ts, b.head
