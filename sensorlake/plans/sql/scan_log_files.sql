-- Logs under the recordings root: .mcap files outside staging folders.
SELECT path,
       CASE WHEN contains(substr(path, 24), '/') THEN regexp_extract(substr(path, 24), '^(.*)/[^/]*$', 1) ELSE '' END AS recording,
       substr(path, 24) AS rel_path,
       regexp_extract(path, '[^/]*$', 0) AS name,
       size_bytes, modified
FROM log_files
WHERE starts_with(path, 'file:/fleet/recordings/') AND ends_with(path, '.mcap')
  AND NOT list_contains(string_split(path, '/'), 'compressed_rosbags')
