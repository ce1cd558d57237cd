-- One catalog record per listed log: names, size, date, duration, topic counts and first types.
WITH logs AS (
  SELECT substr(path, 24) AS rel_path, regexp_extract(path, '[^/]*$', 0) AS name, size_bytes, modified
  FROM log_files WHERE starts_with(path, 'file:/fleet/recordings/') AND ends_with(path, '.mcap')
    AND NOT list_contains(string_split(path, '/'), 'compressed_rosbags')),
m AS (SELECT DISTINCT file, ordinal, topic, msg_type, log_time_ns FROM messages),
ts AS (SELECT file, topic, count(*) AS n, arg_min(msg_type, (log_time_ns, ordinal)) AS t FROM m GROUP BY 1, 2),
maps AS (SELECT file, map(list(topic ORDER BY topic), list(n ORDER BY topic)) AS topics,
                map(list(topic ORDER BY topic), list(t ORDER BY topic)) AS types FROM ts GROUP BY file),
r AS (SELECT file, max(log_time_ns) - min(log_time_ns) AS d FROM m GROUP BY file)
SELECT rel_path, name, regexp_replace(name, '\.mcap$', '') AS stem, size_bytes, CAST(modified AS DATE) AS modified,
       CAST(CASE WHEN d % 1000000000 > 500000000 THEN d // 1000000000 + 1 WHEN d % 1000000000 < 500000000 THEN d // 1000000000
                 ELSE d // 1000000000 + (d // 1000000000) % 2 END AS VARCHAR) || 's' AS duration,
       coalesce(topics, MAP {}) AS topics, coalesce(types, MAP {}) AS types, CAST(NULL AS VARCHAR) AS hash
FROM logs LEFT JOIN maps ON maps.file = logs.rel_path LEFT JOIN r ON r.file = logs.rel_path
