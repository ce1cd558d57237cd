-- Logs at sorted positions 1..3 of every directory.
WITH logs AS (
  SELECT path, CASE WHEN contains(substr(path, 24), '/') THEN regexp_extract(substr(path, 24), '^(.*)/[^/]*$', 1) ELSE '' END AS recording,
         regexp_extract(path, '[^/]*$', 0) AS name
  FROM log_files
  WHERE starts_with(path, 'file:/fleet/recordings/') AND ends_with(path, '.mcap')
    AND NOT list_contains(string_split(path, '/'), 'compressed_rosbags')),
k AS (SELECT *, TRY_CAST(nullif(regexp_extract(regexp_replace(name, '\.mcap$', ''), '_([0-9]+)$', 1), '') AS BIGINT) AS number FROM logs),
r AS (SELECT recording, name, CAST(row_number() OVER (PARTITION BY recording ORDER BY number ASC NULLS LAST, name) - 1 AS INTEGER) AS pos, path FROM k)
SELECT * FROM r WHERE pos BETWEEN 1 AND 3
