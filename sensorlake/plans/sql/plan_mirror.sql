-- Logs (staged copy preferred) and manifests not yet uploaded.
WITH rows AS (
  SELECT path, substr(path, 24) AS rel_path, size_bytes,
         CASE WHEN contains(substr(path, 24), '/') THEN regexp_extract(substr(path, 24), '^(.*)/[^/]*$', 1) ELSE '' END AS recording,
         regexp_extract(path, '[^/]*$', 0) AS name
  FROM log_files WHERE starts_with(path, 'file:/fleet/recordings/')),
c AS (
  SELECT *, false AS first FROM rows
  WHERE ends_with(path, '.mcap') AND NOT list_contains(string_split(path, '/'), 'compressed_rosbags')
  UNION ALL
  SELECT *, true AS first FROM rows WHERE name = 'metadata.yaml'),
s AS (
  SELECT c.recording, CASE WHEN st.path IS NOT NULL THEN st.path ELSE c.path END AS src_path,
         '/srv/ingest/recordings/' || c.rel_path AS dst_uri, c.first,
         CASE WHEN st.path IS NOT NULL THEN st.size_bytes ELSE c.size_bytes END AS size_bytes
  FROM c LEFT JOIN log_files st
    ON NOT c.first AND st.path = 'file:/fleet/recordings/' || CASE WHEN c.recording = '' THEN '' ELSE c.recording || '/' END || 'compressed_rosbags/' || c.name)
SELECT * FROM s
WHERE dst_uri NOT IN (SELECT dst_uri FROM transfers WHERE job = 'upload' AND status = 'ok')
