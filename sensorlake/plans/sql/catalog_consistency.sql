-- Listed logs without messages, and ingested files missing from the listing.
WITH l AS (SELECT substr(path, 24) AS file, size_bytes FROM log_files
           WHERE starts_with(path, 'file:/fleet/recordings/') AND ends_with(path, '.mcap')
             AND NOT list_contains(string_split(path, '/'), 'compressed_rosbags')),
m AS (SELECT file, count(DISTINCT ordinal) AS n FROM messages GROUP BY file)
SELECT coalesce(l.file, m.file) AS file, l.file IS NOT NULL AS in_listing, l.size_bytes, coalesce(m.n, 0) AS n_messages
FROM l FULL JOIN m ON l.file = m.file
WHERE l.file IS NULL OR m.file IS NULL
