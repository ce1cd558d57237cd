-- Ledger URL and status of every frame asset, for sequences that have a ledger.
WITH e AS (SELECT string_split(substr(path, 21), '/') AS parts, regexp_extract(substr(path, 21), '^(.*)/[^/]*$', 1) AS dir,
                  time_sync_groups AS g FROM export_manifests),
f AS (SELECT parts[1] AS dataset, parts[2] AS sequence, dir, i AS fi, g[i] AS grp FROM e, range(1, coalesce(len(g), 0) + 1) t(i)),
a AS (SELECT dataset, sequence, dir, fi, 0 AS slot, 'lidar' AS sensor, grp.lidar.global_id AS gid FROM f
      UNION ALL
      SELECT dataset, sequence, dir, fi, j, grp.cameras[j].name, grp.cameras[j].global_id
      FROM f, range(1, coalesce(len(grp.cameras), 0) + 1) u(j)),
l AS (SELECT regexp_extract(substr(path, 21), '^(.*)/[^/]*$', 1) AS dir, unnest(map_entries(assets_ids)) AS m FROM asset_ledgers),
ls AS (SELECT DISTINCT regexp_extract(substr(path, 21), '^(.*)/[^/]*$', 1) AS dir FROM asset_ledgers)
SELECT a.dataset, a.sequence, CAST(a.fi - 1 AS INTEGER) AS frame_idx, CAST(a.slot AS INTEGER) AS slot, a.sensor, a.gid AS global_id,
       l.m.value.s3_url AS s3_url,
       CASE WHEN l.m.value.s3_url IS NULL THEN 'missing' WHEN l.m.value.s3_url = 'UPLOAD_FAIL' THEN 'upload_fail' ELSE 'ok' END AS status
FROM a JOIN ls ON a.dir = ls.dir LEFT JOIN l ON l.dir = a.dir AND l.m.key = a.gid
