-- Dry-run upload plan: every directory's manifest then logs (staged copy preferred), numbered, minus files already uploaded.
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
  SELECT c.recording, c.name, c.first, CASE WHEN st.path IS NOT NULL THEN st.path ELSE c.path END AS src_path,
         '/srv/ingest/recordings/' || c.rel_path AS dst_uri,
         CASE WHEN st.path IS NOT NULL THEN st.size_bytes ELSE c.size_bytes END AS size_bytes,
         coalesce(TRY_CAST(nullif(regexp_extract(regexp_replace(c.name, '\.mcap$', ''), '_([0-9]+)$', 1), '') AS BIGINT),
                  CASE WHEN regexp_full_match(regexp_replace(c.name, '\.mcap$', ''), '[0-9]+')
                       THEN TRY_CAST(regexp_replace(c.name, '\.mcap$', '') AS BIGINT) END) AS n
  FROM c LEFT JOIN log_files st
    ON NOT c.first AND st.path = 'file:/fleet/recordings/' || CASE WHEN c.recording = '' THEN '' ELSE c.recording || '/' END || 'compressed_rosbags/' || c.name),
o AS (SELECT *, CAST(row_number() OVER (PARTITION BY recording ORDER BY first DESC, n ASC NULLS FIRST, name) AS INTEGER) AS seq_no FROM s)
SELECT recording, seq_no, src_path, dst_uri, size_bytes, 'ok' AS status, 0.0 AS elapsed_s FROM o
WHERE dst_uri NOT IN (SELECT dst_uri FROM transfers WHERE job = 'upload' AND status = 'ok')
