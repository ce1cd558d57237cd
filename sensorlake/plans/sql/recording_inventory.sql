-- Directories holding logs, sorted, plus a '*' total row.
WITH logs AS (
  SELECT CASE WHEN contains(substr(path, 24), '/') THEN regexp_extract(substr(path, 24), '^(.*)/[^/]*$', 1) ELSE '' END AS recording,
         size_bytes
  FROM log_files
  WHERE starts_with(path, 'file:/fleet/recordings/') AND ends_with(path, '.mcap')
    AND NOT list_contains(string_split(path, '/'), 'compressed_rosbags')),
d AS (SELECT recording, count(*) AS n_logs, sum(size_bytes) AS total_bytes FROM logs GROUP BY recording)
SELECT recording, CAST(row_number() OVER (ORDER BY recording) AS INTEGER) AS pos, n_logs, CAST(total_bytes AS BIGINT) AS total_bytes FROM d
UNION ALL
SELECT '*', 0, coalesce(sum(n_logs), 0), CAST(coalesce(sum(total_bytes), 0) AS BIGINT) FROM d
