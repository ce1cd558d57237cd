-- Frames of every complete recording's splits with their nearest cameras (rule order), brute force.
WITH logs AS (
  SELECT substr(path, 24) AS rel_path,
         CASE WHEN contains(substr(path, 24), '/') THEN regexp_extract(substr(path, 24), '^(.*)/[^/]*$', 1) ELSE '' END AS recording,
         regexp_extract(path, '[^/]*$', 0) AS name
  FROM log_files WHERE starts_with(path, 'file:/fleet/recordings/') AND ends_with(path, '.mcap')
    AND NOT list_contains(string_split(path, '/'), 'compressed_rosbags')),
man AS (SELECT regexp_extract(substr(path, 24), '^(.*)/[^/]*$', 1) AS recording,
               list_distinct(list_transform(coalesce(rosbag2_bagfile_information.relative_file_paths, []),
                                            lambda e: regexp_extract(substr(path, 24), '^(.*)/[^/]*$', 1) || '/' || e)) AS exp
        FROM manifests WHERE regexp_extract(path, '[^/]*$', 0) = 'metadata.yaml'),
rec AS (SELECT recording, list_distinct(list(rel_path)) AS got FROM logs GROUP BY recording),
complete AS (SELECT man.recording FROM man JOIN rec USING (recording)
             WHERE len(exp) > 0 AND list_sort(exp) = list_sort(got)),
splits AS (SELECT l.recording, l.rel_path AS file,
                  'sequence_' || CAST(row_number() OVER (PARTITION BY l.recording ORDER BY TRY_CAST(nullif(regexp_extract(regexp_replace(l.name, '\.mcap$', ''), '_([0-9]+)$', 1), '') AS BIGINT) ASC NULLS LAST, l.name) - 1 AS VARCHAR) AS sequence
           FROM logs l JOIN complete USING (recording)),
m AS (SELECT DISTINCT file, ordinal, topic, log_time_ns, header_stamp_ns FROM messages WHERE file IN (SELECT file FROM splits)),
rules AS (SELECT *, row_number() OVER () AS rule_pos FROM export_rules),
fr AS (SELECT file, ordinal, coalesce(header_stamp_ns, log_time_ns) AS stamp,
              row_number() OVER (PARTITION BY file ORDER BY coalesce(header_stamp_ns, log_time_ns), ordinal) - 1 AS frame_idx
       FROM m WHERE topic IN (SELECT topic FROM export_rules WHERE type = 'PointCloud2')),
im AS (SELECT file, ordinal, string_split(r.topic_dir, '/')[-1] AS camera, r.rule_pos,
              coalesce(header_stamp_ns, log_time_ns) - CAST(coalesce(r.timestamp_offset_ms, 0) AS BIGINT) * 1000000 AS t
       FROM m JOIN rules r USING (topic) WHERE r.type = 'CompressedImage'),
hit AS (SELECT DISTINCT fr.file, fr.frame_idx, im.camera, im.rule_pos
        FROM fr JOIN im ON fr.file = im.file AND abs(im.t - fr.stamp) <= 50000000),
cams AS (SELECT file, frame_idx, list(camera ORDER BY rule_pos) AS cameras FROM hit GROUP BY 1, 2)
SELECT s.recording AS dataset, s.sequence, CAST(fr.frame_idx AS INTEGER) AS frame_idx, fr.stamp AS stamp_ns,
       fr.ordinal AS lidar_ordinal, coalesce(cams.cameras, []) AS cameras
FROM fr JOIN splits s USING (file) LEFT JOIN cams USING (file, frame_idx)
