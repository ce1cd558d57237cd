-- Dry-run backup plan: each directory's logs in split order, then its manifest.
WITH rows AS (
  SELECT path, CASE WHEN contains(substr(path, 24), '/') THEN regexp_extract(substr(path, 24), '^(.*)/[^/]*$', 1) ELSE '' END AS recording,
         regexp_extract(path, '[^/]*$', 0) AS name
  FROM log_files WHERE starts_with(path, 'file:/fleet/recordings/')),
items AS (
  SELECT recording, path, name, 0 AS phase,
         TRY_CAST(nullif(regexp_extract(regexp_replace(name, '\.mcap$', ''), '_([0-9]+)$', 1), '') AS BIGINT) AS n
  FROM rows WHERE ends_with(path, '.mcap') AND NOT list_contains(string_split(path, '/'), 'compressed_rosbags')
  UNION ALL
  SELECT recording, path, name, 1, NULL FROM rows WHERE name = 'metadata.yaml')
SELECT recording, CAST(row_number() OVER (PARTITION BY recording ORDER BY phase, n ASC NULLS LAST, name) AS INTEGER) AS item_pos,
       path AS src_path, concat_ws('/', recording, name) AS key,
       's3://fleet-backup/' || concat_ws('/', recording, name) AS dst_uri, 'dryrun-uuid' AS uuid
FROM items
