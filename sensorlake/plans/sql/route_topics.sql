-- Messages on rule topics, ranked per (file, topic) and thinned by the rule's interval.
WITH m AS (SELECT DISTINCT file, ordinal, topic, log_time_ns FROM messages),
r AS (SELECT m.*, type, topic_dir, timestamp_offset_ms, sample_interval,
             row_number() OVER (PARTITION BY file, m.topic ORDER BY log_time_ns, ordinal) - 1 AS rank
      FROM m JOIN export_rules USING (topic))
SELECT file, ordinal, topic, type, topic_dir, CASE WHEN type = 'CompressedImage' THEN timestamp_offset_ms END AS timestamp_offset_ms,
       rank, log_time_ns
FROM r
WHERE CASE WHEN sample_interval = 1 THEN true WHEN sample_interval = 0 THEN rank = 0
           WHEN sample_interval > 1 THEN rank % sample_interval = 0 ELSE false END
