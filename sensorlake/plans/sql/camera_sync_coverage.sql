-- Share of lidar frames per log and configured camera that found an image within 50 ms.
WITH m AS (SELECT DISTINCT file, ordinal, topic, log_time_ns, header_stamp_ns FROM messages),
fr AS (SELECT file, ordinal, coalesce(header_stamp_ns, log_time_ns) AS stamp FROM m
       WHERE topic IN (SELECT topic FROM export_rules WHERE type = 'PointCloud2')),
im AS (SELECT file, ordinal, string_split(r.topic_dir, '/')[-1] AS camera,
              coalesce(header_stamp_ns, log_time_ns) - CAST(coalesce(r.timestamp_offset_ms, 0) AS BIGINT) * 1000000 AS t
       FROM m JOIN export_rules r USING (topic) WHERE r.type = 'CompressedImage'),
best AS (SELECT fr.file, fr.ordinal, im.camera, min(abs(im.t - fr.stamp)) AS d
         FROM fr JOIN im ON fr.file = im.file AND abs(im.t - fr.stamp) <= 50000000 GROUP BY ALL),
cams AS (SELECT DISTINCT string_split(topic_dir, '/')[-1] AS camera FROM export_rules WHERE type = 'CompressedImage'),
nf AS (SELECT file, count(*) AS n_frames FROM fr GROUP BY file)
SELECT nf.file, cams.camera, nf.n_frames, count(best.d) AS n_matched, count(best.d) / nf.n_frames AS coverage,
       avg(best.d / 1e6) AS mean_abs_delta_ms
FROM nf CROSS JOIN cams LEFT JOIN best ON best.file = nf.file AND best.camera = cams.camera
GROUP BY nf.file, cams.camera, nf.n_frames
