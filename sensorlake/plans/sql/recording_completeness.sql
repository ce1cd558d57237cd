-- Expected split set of each manifest against the logs received in its directory.
WITH logs AS (
  SELECT CASE WHEN contains(substr(path, 24), '/') THEN regexp_extract(substr(path, 24), '^(.*)/[^/]*$', 1) ELSE '' END AS recording,
         substr(path, 24) AS rel_path
  FROM log_files
  WHERE starts_with(path, 'file:/fleet/recordings/') AND ends_with(path, '.mcap')
    AND NOT list_contains(string_split(path, '/'), 'compressed_rosbags')),
man AS (SELECT regexp_extract(substr(path, 24), '^(.*)/[^/]*$', 1) AS recording,
               rosbag2_bagfile_information.relative_file_paths AS entries FROM manifests
        WHERE regexp_extract(path, '[^/]*$', 0) = 'metadata.yaml'),
exp AS (SELECT recording, list_distinct(coalesce(list_transform(entries, lambda e: recording || '/' || e), [])) AS exp FROM man),
rec AS (SELECT recording, list_distinct(list(rel_path)) AS rec FROM logs GROUP BY recording),
j AS (SELECT coalesce(exp.recording, rec.recording) AS recording, exp.recording IS NOT NULL AS has_manifest,
             coalesce(exp, []) AS exp, coalesce(rec, []) AS rec
      FROM exp FULL JOIN rec ON exp.recording = rec.recording)
SELECT recording, has_manifest, CAST(len(exp) AS INTEGER) AS n_expected, CAST(len(rec) AS INTEGER) AS n_received,
       list_sort(list_filter(exp, lambda x: NOT list_contains(rec, x))) AS missing,
       list_sort(list_filter(rec, lambda x: NOT list_contains(exp, x))) AS unexpected,
       has_manifest AND len(exp) > 0 AND len(list_filter(exp, lambda x: NOT list_contains(rec, x))) = 0
         AND len(list_filter(rec, lambda x: NOT list_contains(exp, x))) = 0 AS complete
FROM j
