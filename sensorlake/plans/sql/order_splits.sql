-- Logs ranked per directory by split number under the merge and upload policies.
WITH logs AS (
  SELECT CASE WHEN contains(substr(path, 24), '/') THEN regexp_extract(substr(path, 24), '^(.*)/[^/]*$', 1) ELSE '' END AS recording,
         regexp_extract(path, '[^/]*$', 0) AS name
  FROM log_files
  WHERE starts_with(path, 'file:/fleet/recordings/') AND ends_with(path, '.mcap')
    AND NOT list_contains(string_split(path, '/'), 'compressed_rosbags')),
n AS (SELECT recording, name, regexp_replace(name, '\.mcap$', '') AS stem FROM logs),
k AS (SELECT recording, name, stem,
             TRY_CAST(nullif(regexp_extract(stem, '_([0-9]+)$', 1), '') AS BIGINT) AS number FROM n)
SELECT recording, name, number,
       CAST(row_number() OVER (PARTITION BY recording ORDER BY number ASC NULLS LAST, name) - 1 AS INTEGER) AS merge_pos,
       CAST(row_number() OVER (PARTITION BY recording ORDER BY coalesce(number, CASE WHEN regexp_matches(stem, '^[0-9]+$') THEN TRY_CAST(stem AS BIGINT) END) ASC NULLS FIRST, name) - 1 AS INTEGER) AS upload_pos
FROM k
