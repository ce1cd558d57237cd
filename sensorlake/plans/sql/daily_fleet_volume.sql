-- What the fleet recorded per UTC day.
WITH m AS (SELECT DISTINCT file, ordinal, recording, log_time_ns, msg_type, octet_length(payload) AS b FROM messages)
SELECT CAST(DATE '1970-01-01' + CAST(log_time_ns // 86400000000000 AS INTEGER) AS DATE) AS day,
       count(DISTINCT recording) AS n_recordings, count(DISTINCT file) AS n_files, count(*) AS n_messages,
       CAST(sum(b) AS BIGINT) AS payload_bytes, count(*) FILTER (WHERE msg_type = 'sensor_msgs/msg/PointCloud2') AS n_sweeps
FROM m GROUP BY 1
