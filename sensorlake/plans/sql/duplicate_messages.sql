-- Keys ingested more than once, with copy count and whether all copies agree.
SELECT file, ordinal, count(*) AS n_copies,
       count(DISTINCT (recording, topic, msg_type, log_time_ns, header_stamp_ns, payload)) = 1 AS identical
FROM messages GROUP BY file, ordinal HAVING count(*) > 1
