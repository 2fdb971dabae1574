-- One row per server and snapshot with its main memory figures, and page life against its recommended minimum.
WITH named AS (
  SELECT server_id, snapshot_ts, regexp_replace(object_name, '^.*:', '') AS obj, rtrim(counter_name) AS name,
         rtrim(instance_name) AS instance_name, cntr_value
  FROM memory_counters WHERE object_name LIKE '%:%'),
picked AS (
  SELECT *, split_part(name, ' ', 1) AS word FROM named
  WHERE (obj IN ('Buffer Node', 'Buffer Manager', 'Memory Node', 'Plan Cache')
         AND (name || ' ' ILIKE '%pages %' OR name ILIKE '%Node Memory (KB)%' OR name = 'Page life expectancy'))
     OR (obj = 'Memory Manager' AND (name LIKE 'Memory Grants %' OR name IN (
         'Granted Workspace Memory (KB)', 'Maximum Workspace Memory (KB)', 'Target Server Memory (KB)',
         'Total Server Memory (KB)', 'Connection Memory (KB)', 'Lock Memory (KB)', 'Optimizer Memory (KB)',
         'SQL Cache Memory (KB)', 'Free Memory (KB)', 'Reserved Server Memory (KB)', 'Database Cache Memory (KB)',
         'Stolen Server Memory (KB)')))
     OR (obj = 'Cursor Manager by Type' AND name = 'Cursor memory usage' AND instance_name = '_Total')),
kept AS (
  SELECT * FROM picked p
  WHERE obj NOT LIKE 'Buffer%' OR NOT EXISTS (
    SELECT 1 FROM picked c WHERE c.server_id = p.server_id AND c.snapshot_ts = p.snapshot_ts
      AND c.obj = replace(p.obj, 'Buffer', 'Memory') AND c.word = p.word)),
figures AS (
  SELECT server_id, snapshot_ts,
         CASE WHEN obj LIKE 'Cursor%' THEN 'Cursor' ELSE replace(obj, 'Buffer', 'Memory') END AS object_name,
         CASE WHEN obj LIKE 'Buffer%' AND name = 'Free pages' THEN 'Free Memory'
              WHEN obj LIKE 'Buffer%' AND name = 'Database pages' THEN 'Database Cache Memory'
              WHEN obj LIKE 'Buffer%' AND name = 'Stolen pages' THEN 'Stolen Server Memory'
              WHEN obj LIKE 'Buffer%' AND name = 'Reserved pages' THEN 'Reserved Server Memory'
              WHEN obj LIKE 'Buffer%' AND name = 'Foreign pages' THEN 'Foreign Node Memory'
              ELSE regexp_replace(name, ' pages| \(KB\)', '', 'i') END AS counter_name,
         instance_name, cntr_value,
         round(CASE WHEN name ILIKE '%pages' THEN cntr_value / 128.0
                    WHEN name LIKE '%(KB)' OR obj LIKE 'Cursor%' THEN cntr_value / 1024.0
                    ELSE cntr_value END, 2) AS formatted_value
  FROM kept),
summed AS (
  SELECT server_id, snapshot_ts,
         max(formatted_value) FILTER (counter_name = 'Target Server Memory') AS target_mb,
         max(formatted_value) FILTER (counter_name = 'Total Server Memory') AS total_mb,
         max(formatted_value) FILTER (counter_name = 'Database Cache Memory') AS cache_mb,
         max(formatted_value) FILTER (counter_name = 'Stolen Server Memory') AS stolen_mb,
         max(formatted_value) FILTER (counter_name = 'Free Memory') AS free_mb,
         max(cntr_value) FILTER (counter_name = 'Memory Grants Pending') AS grants_pending,
         max(cntr_value) FILTER (counter_name = 'Page life expectancy') AS page_life_expectancy
  FROM figures WHERE object_name = 'Memory Manager' GROUP BY ALL)
SELECT server_id, snapshot_ts, target_mb, total_mb, cache_mb, stolen_mb, free_mb, grants_pending, page_life_expectancy,
       CASE WHEN page_life_expectancy IS NOT NULL THEN greatest(300, ceil(cache_mb * 5 / 4096) * 60) + 0 * cache_mb END AS recommended_minimum,
       page_life_expectancy < recommended_minimum AS below_minimum
FROM (SELECT DISTINCT server_id, snapshot_ts FROM memory_counters) LEFT JOIN summed USING (server_id, snapshot_ts)
