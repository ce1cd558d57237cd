-- The clean messages table: one row per (file, ordinal) with stamp, UTC date and listing flag.
WITH m AS (SELECT DISTINCT * FROM messages)
SELECT recording, file, ordinal, topic, msg_type, log_time_ns, header_stamp_ns, coalesce(header_stamp_ns, log_time_ns) AS stamp_ns,
       payload, CAST(DATE '1970-01-01' + CAST(log_time_ns // 86400000000000 AS INTEGER) AS DATE) AS log_date,
       'file:/fleet/recordings/' || file IN (SELECT path FROM log_files) AS listed
FROM m
