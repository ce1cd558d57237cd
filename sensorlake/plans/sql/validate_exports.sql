-- First error of each sequence before publishing and before assembly.
WITH s AS (
  SELECT string_split(substr(path, 21), '/') AS parts,
         regexp_extract(substr(path, 21), '^(.*)/[^/]*$', 1) AS dir, rosbags, time_sync_groups FROM export_manifests),
f AS (
  SELECT parts[1] AS dataset, parts[2] AS sequence,
         CASE WHEN coalesce(len(rosbags), 0) = 0 THEN 'no_rosbags'
              WHEN coalesce(len(time_sync_groups), 0) = 0 THEN 'no_sync_groups' END AS pub,
         EXISTS (SELECT 1 FROM asset_ledgers a WHERE a.path = 'file:/fleet/exports/' || dir || '/upload_metadata.json') AS has_ledger,
         EXISTS (SELECT 1 FROM trajectory_files t WHERE ends_with(t.path, '.tum')
                 AND regexp_extract(substr(t.path, 21), '^(.*)/[^/]*$', 1) = dir) AS has_traj,
         EXISTS (SELECT 1 FROM transform_files x WHERE x.path = 'file:/fleet/exports/' || dir || '/extrinsics/transforms.yaml') AS has_tf
  FROM s)
SELECT dataset, sequence, 'publish' AS stage, pub IS NULL AS ok, pub AS error FROM f
UNION ALL
SELECT dataset, sequence, 'assemble', err IS NULL, err FROM (
  SELECT dataset, sequence, CASE WHEN pub IS NOT NULL THEN pub WHEN NOT has_ledger THEN 'no_ledger'
                                 WHEN NOT has_traj THEN 'no_trajectory' WHEN NOT has_tf THEN 'no_transforms' END AS err FROM f)
