-- Source split of each sequence and whether the listing has it.
WITH s AS (SELECT string_split(substr(path, 21), '/') AS parts, rosbags FROM export_manifests),
k AS (SELECT parts[1] AS dataset, parts[2] AS sequence,
             CASE WHEN len(rosbags) > 0 THEN parts[1] || '/' || rosbags[1] END AS source FROM s)
SELECT dataset, sequence, source,
       coalesce(source IS NOT NULL AND 'file:/fleet/recordings/' || source IN (SELECT path FROM log_files), false) AS found
FROM k
