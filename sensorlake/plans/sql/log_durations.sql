-- First, last and duration per ingested or listed log; duration rounded half to even.
WITH r AS (SELECT file, min(log_time_ns) AS first_ns, max(log_time_ns) AS last_ns FROM messages GROUP BY file),
l AS (SELECT DISTINCT substr(path, 24) AS file FROM log_files
      WHERE starts_with(path, 'file:/fleet/recordings/') AND ends_with(path, '.mcap')
        AND NOT list_contains(string_split(path, '/'), 'compressed_rosbags')),
f AS (SELECT coalesce(r.file, l.file) AS file, first_ns, last_ns FROM r FULL JOIN l ON r.file = l.file),
d AS (SELECT file, first_ns, last_ns, last_ns - first_ns AS duration_ns,
             (last_ns - first_ns) // 1000000000 AS q, (last_ns - first_ns) % 1000000000 AS rem FROM f)
SELECT file, first_ns, last_ns, duration_ns,
       CAST(CASE WHEN rem > 500000000 THEN q + 1 WHEN rem < 500000000 THEN q ELSE q + q % 2 END AS VARCHAR) || 's' AS duration
FROM d
