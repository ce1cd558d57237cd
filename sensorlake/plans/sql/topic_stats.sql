-- Messages, first-seen type and distinct types per (file, topic), copies counted once.
WITH m AS (SELECT DISTINCT file, ordinal, topic, msg_type, log_time_ns FROM messages)
SELECT file, topic, count(*) AS n_messages,
       arg_min(msg_type, (log_time_ns, ordinal)) AS first_type,
       CAST(count(DISTINCT msg_type) AS INTEGER) AS n_types
FROM m GROUP BY file, topic
