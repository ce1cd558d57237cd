-- Final state of the streamed per-(file, topic) counts: the same as over the whole table.
WITH m AS (SELECT DISTINCT file, ordinal, topic, msg_type, log_time_ns FROM messages)
SELECT file, topic, count(*) AS n_messages, arg_min(msg_type, (log_time_ns, ordinal)) AS first_type FROM m GROUP BY file, topic
