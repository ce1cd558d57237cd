-- Recordings emitted at the first arrival, in (modified, path) order, after which the latest
-- manifest's non-empty split set equals the set of splits received so far.
WITH a AS (
  SELECT l.path, l.modified, substr(l.path, 24) AS rel_path,
         CASE WHEN contains(substr(l.path, 24), '/') THEN regexp_extract(substr(l.path, 24), '^(.*)/[^/]*$', 1) ELSE '' END AS recording,
         regexp_extract(l.path, '[^/]*$', 0) AS name,
         m.rosbag2_bagfile_information.relative_file_paths AS entries
  FROM log_files l LEFT JOIN manifests m ON l.path = m.path
  WHERE starts_with(l.path, 'file:/fleet/recordings/')),
c AS (
  SELECT *, CASE WHEN name = 'metadata.yaml' THEN 'manifest'
                 WHEN ends_with(path, '.mcap') AND NOT list_contains(string_split(path, '/'), 'compressed_rosbags') THEN 'split'
            END AS kind
  FROM a),
o AS (
  SELECT recording, path, modified, kind, rel_path,
         CASE WHEN kind = 'manifest' THEN
           coalesce(list_transform(entries, lambda e: CASE WHEN recording = '' THEN e ELSE recording || '/' || e END), [])
         END AS expected,
         row_number() OVER (PARTITION BY recording ORDER BY modified, path) AS k
  FROM c WHERE kind IS NOT NULL),
steps AS (
  SELECT o.recording, o.k, o.modified,
         (SELECT list_sort(list_distinct(m.expected)) FROM o m
          WHERE m.recording = o.recording AND m.kind = 'manifest' AND m.k <= o.k
          ORDER BY m.k DESC LIMIT 1) AS expected,
         (SELECT coalesce(list_sort(list_distinct(list(r.rel_path))), []) FROM o r
          WHERE r.recording = o.recording AND r.kind = 'split' AND r.k <= o.k) AS received
  FROM o)
SELECT recording, arg_min(modified, k) AS completed_at, CAST(len(arg_min(expected, k)) AS INTEGER) AS n_files
FROM steps
WHERE expected IS NOT NULL AND len(expected) > 0 AND expected = received
GROUP BY recording
