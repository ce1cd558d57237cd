-- Registration status, ordered sequences and first source split per dataset.
WITH s AS (SELECT string_split(substr(path, 21), '/')[1] AS dataset, string_split(substr(path, 21), '/')[2] AS sequence, rosbags
           FROM export_manifests),
k AS (SELECT *, coalesce(TRY_CAST(nullif(regexp_extract(sequence, '_([0-9]+)$', 1), '') AS BIGINT), 10000) AS n FROM s),
d AS (SELECT dataset, list(sequence ORDER BY n, sequence) AS sequences, count(*) AS n_sequences,
             arg_min(CASE WHEN len(rosbags) > 0 THEN dataset || '/' || rosbags[1] END, (n, sequence)) AS first_split
      FROM k GROUP BY dataset),
reg AS (SELECT DISTINCT dataset FROM label_registry WHERE kind = 'dataset'),
logs AS (SELECT path FROM log_files WHERE ends_with(path, '.mcap') AND NOT list_contains(string_split(path, '/'), 'compressed_rosbags'))
SELECT d.dataset, CASE WHEN reg.dataset IS NOT NULL THEN 'exists' ELSE 'created' END AS status, 'multisensor-sequence' AS task_type,
       CAST(n_sequences AS INTEGER) AS n_sequences, sequences, first_split,
       coalesce(first_split IS NOT NULL AND 'file:/fleet/recordings/' || first_split IN (SELECT path FROM logs), false) AS split_found
FROM d LEFT JOIN reg ON reg.dataset = d.dataset
