-- Failed uploads and frame assets missing from each ledger.
WITH led AS (SELECT path, string_split(substr(path, 21), '/') AS parts, regexp_extract(substr(path, 21), '^(.*)/[^/]*$', 1) AS dir,
                    assets_ids FROM asset_ledgers),
e AS (SELECT regexp_extract(substr(path, 21), '^(.*)/[^/]*$', 1) AS dir, time_sync_groups AS g FROM export_manifests),
ids AS (SELECT dir, g[i].lidar.global_id AS gid FROM e, range(1, coalesce(len(g), 0) + 1) t(i)
        UNION
        SELECT dir, g[i].cameras[j].global_id FROM e, range(1, coalesce(len(g), 0) + 1) t(i), range(1, coalesce(len(g[i].cameras), 0) + 1) u(j)),
failed AS (SELECT dir, m.key AS k FROM (SELECT dir, unnest(map_entries(assets_ids)) AS m FROM led)
           WHERE m.value.uuid = 'UPLOAD_FAIL' OR m.value.s3_url = 'UPLOAD_FAIL'),
missing AS (SELECT ids.dir, ids.gid AS k FROM ids JOIN led ON ids.dir = led.dir
            WHERE gid IS NOT NULL AND NOT list_contains(map_keys(led.assets_ids), gid))
SELECT parts[1] AS dataset, parts[2] AS sequence, CAST(cardinality(assets_ids) AS INTEGER) AS n_assets,
       coalesce((SELECT list(k ORDER BY TRY_CAST(k AS BIGINT) NULLS LAST, k) FROM failed f WHERE f.dir = led.dir), []) AS failed_ids,
       coalesce((SELECT list(k ORDER BY TRY_CAST(k AS BIGINT) NULLS LAST, k) FROM missing m WHERE m.dir = led.dir), []) AS missing_ids
FROM led
