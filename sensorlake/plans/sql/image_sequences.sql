-- Frames regrouped by camera for every sequence with a ledger; gaps kept, silent cameras empty.
WITH e AS (SELECT string_split(substr(path, 21), '/') AS parts, regexp_extract(substr(path, 21), '^(.*)/[^/]*$', 1) AS dir,
                  time_sync_groups AS g FROM export_manifests),
ls AS (SELECT DISTINCT regexp_extract(substr(path, 21), '^(.*)/[^/]*$', 1) AS dir FROM asset_ledgers),
seqs AS (SELECT parts[1] AS dataset, parts[2] AS sequence, e.dir, g FROM e JOIN ls ON e.dir = ls.dir),
cams AS (SELECT * FROM (VALUES ('fsp_l'), ('fsp_r'), ('rsp_l'), ('rsp_r'), ('lspf_r'), ('lspr_l'), ('rspf_l'), ('rspr_r')) t(camera)),
entries AS (SELECT dataset, sequence, dir, i - 1 AS fi, j AS slot, g[i].cameras[j].name AS camera, g[i].cameras[j].global_id AS gid
            FROM seqs, range(1, coalesce(len(g), 0) + 1) t(i), range(1, coalesce(len(g[i].cameras), 0) + 1) u(j)),
last AS (SELECT dataset, sequence, dir, fi, camera, arg_max(gid, slot) AS gid FROM entries GROUP BY ALL),
l AS (SELECT regexp_extract(substr(path, 21), '^(.*)/[^/]*$', 1) AS dir, unnest(map_entries(assets_ids)) AS m FROM asset_ledgers),
u AS (SELECT last.*, l.m.value.s3_url AS url FROM last LEFT JOIN l ON l.dir = last.dir AND l.m.key = last.gid),
agg AS (SELECT dataset, sequence, camera, list({'url': url, 'name': 'frame_' || fi} ORDER BY fi) AS frames FROM u GROUP BY ALL)
SELECT s.dataset, s.sequence, c.camera, coalesce(agg.frames, []) AS frames, CAST(coalesce(len(agg.frames), 0) AS INTEGER) AS n_images
FROM seqs s CROSS JOIN cams c LEFT JOIN agg ON agg.dataset = s.dataset AND agg.sequence = s.sequence AND agg.camera = c.camera
