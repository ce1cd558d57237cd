-- Brute-force nearest image per frame and camera within 50 ms (ties: earlier time, lower ordinal).
WITH m AS (SELECT DISTINCT file, ordinal, topic, log_time_ns, header_stamp_ns FROM messages),
fr AS (SELECT file, ordinal, coalesce(header_stamp_ns, log_time_ns) AS stamp,
              row_number() OVER (PARTITION BY file ORDER BY coalesce(header_stamp_ns, log_time_ns), ordinal) - 1 AS frame_idx
       FROM m WHERE topic IN (SELECT topic FROM export_rules WHERE type = 'PointCloud2')),
im AS (SELECT file, ordinal, string_split(r.topic_dir, '/')[-1] AS camera,
              coalesce(header_stamp_ns, log_time_ns) - CAST(coalesce(r.timestamp_offset_ms, 0) AS BIGINT) * 1000000 AS t
       FROM m JOIN export_rules r USING (topic) WHERE r.type = 'CompressedImage'),
c AS (SELECT fr.file, fr.frame_idx, fr.ordinal AS lidar_ordinal, fr.stamp AS stamp_ns, im.camera, im.ordinal AS camera_ordinal,
             im.t - fr.stamp AS delta_ns,
             row_number() OVER (PARTITION BY fr.file, fr.frame_idx, im.camera ORDER BY abs(im.t - fr.stamp), im.t, im.ordinal) AS k
      FROM fr JOIN im ON fr.file = im.file AND abs(im.t - fr.stamp) <= 50000000)
SELECT file, CAST(frame_idx AS INTEGER) AS frame_idx, lidar_ordinal, stamp_ns, camera, camera_ordinal, delta_ns FROM c WHERE k = 1
