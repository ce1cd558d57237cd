-- Logs and manifest of each directory that have (not) been backed up successfully.
WITH rows AS (
  SELECT path, CASE WHEN contains(substr(path, 24), '/') THEN regexp_extract(substr(path, 24), '^(.*)/[^/]*$', 1) ELSE '' END AS recording,
         regexp_extract(path, '[^/]*$', 0) AS name
  FROM log_files WHERE starts_with(path, 'file:/fleet/recordings/')),
items AS (
  SELECT recording, path FROM rows
  WHERE (ends_with(path, '.mcap') AND NOT list_contains(string_split(path, '/'), 'compressed_rosbags')) OR name = 'metadata.yaml'),
done AS (SELECT DISTINCT src_path FROM transfers WHERE job = 'backup' AND status = 'ok')
SELECT recording, CAST(count(*) AS INTEGER) AS n_items, CAST(count(d.src_path) AS INTEGER) AS n_backed_up,
       coalesce(list_sort(list(i.path) FILTER (WHERE d.src_path IS NULL)), []) AS missing,
       count(*) FILTER (WHERE d.src_path IS NULL) = 0 AS complete
FROM items i LEFT JOIN done d ON i.path = d.src_path GROUP BY recording
