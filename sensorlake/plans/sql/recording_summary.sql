-- Time range, files, messages, listed logs and topics per recording directory.
WITH m AS (SELECT DISTINCT file, ordinal, recording, topic, log_time_ns FROM messages),
r AS (SELECT recording, min(log_time_ns) AS start_ns, max(log_time_ns) AS end_ns, count(DISTINCT file) AS n_files,
             count(*) AS n_messages, list_sort(list_distinct(list(topic))) AS topics FROM m GROUP BY recording),
l AS (SELECT CASE WHEN contains(substr(path, 24), '/') THEN regexp_extract(substr(path, 24), '^(.*)/[^/]*$', 1) ELSE '' END AS recording,
             count(*) AS n_listed, sum(size_bytes) AS listed_bytes
      FROM log_files WHERE starts_with(path, 'file:/fleet/recordings/') AND ends_with(path, '.mcap')
        AND NOT list_contains(string_split(path, '/'), 'compressed_rosbags') GROUP BY 1)
SELECT coalesce(r.recording, l.recording) AS recording, start_ns, end_ns, coalesce(n_files, 0) AS n_files,
       coalesce(n_listed, 0) AS n_listed, CAST(coalesce(listed_bytes, 0) AS BIGINT) AS listed_bytes,
       coalesce(n_messages, 0) AS n_messages, coalesce(topics, []) AS topics
FROM r FULL JOIN l ON r.recording = l.recording
