-- Topics whose type changes inside a log.
WITH m AS (SELECT DISTINCT file, ordinal, topic, msg_type, log_time_ns FROM messages),
t AS (SELECT file, topic, msg_type, min((log_time_ns, ordinal)) AS first_seen FROM m GROUP BY ALL),
f AS (SELECT file, topic, arg_min(msg_type, (log_time_ns, ordinal)) AS first_type,
             arg_max(msg_type, (log_time_ns, ordinal)) AS last_type FROM m GROUP BY ALL),
c AS (SELECT t.file, t.topic, count(*) AS n, list(t.msg_type ORDER BY t.first_seen) AS types,
             min(CASE WHEN t.msg_type <> f.first_type THEN t.first_seen END) AS sw
      FROM t JOIN f USING (file, topic) GROUP BY ALL)
SELECT c.file, c.topic, types, first_type, last_type, sw[1] AS switch_ns
FROM c JOIN f USING (file, topic) WHERE n >= 2
