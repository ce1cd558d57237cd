-- Each manifest entry as an expected split path, in list order.
WITH m AS (
  SELECT regexp_extract(substr(path, 24), '^(.*)/[^/]*$', 1) AS recording,
         rosbag2_bagfile_information.relative_file_paths AS entries
  FROM manifests)
SELECT recording, CAST(i - 1 AS INTEGER) AS pos, recording || '/' || entries[i] AS rel_path
FROM m, range(1, len(entries) + 1) t(i)
WHERE entries IS NOT NULL
