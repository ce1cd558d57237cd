-- Long gaps in lidar and camera streams, and stream topics absent from a log with lidar.
WITH s AS (SELECT topic, type FROM export_rules WHERE type IN ('PointCloud2', 'CompressedImage')),
m AS (SELECT DISTINCT file, ordinal, topic, log_time_ns FROM messages WHERE topic IN (SELECT topic FROM s)),
g AS (SELECT file, topic, log_time_ns, lag(log_time_ns) OVER (PARTITION BY file, topic ORDER BY log_time_ns, ordinal) AS p FROM m),
lf AS (SELECT DISTINCT file FROM m WHERE topic IN (SELECT topic FROM s WHERE type = 'PointCloud2'))
SELECT file, topic, 'gap' AS kind, p AS gap_start_ns, log_time_ns AS gap_end_ns, log_time_ns - p AS gap_ns
FROM g WHERE log_time_ns - p > 250 * 1000000
UNION ALL
SELECT lf.file, s.topic, 'absent', NULL, NULL, NULL FROM lf CROSS JOIN s
WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.file = lf.file AND m.topic = s.topic)
