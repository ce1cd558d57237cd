-- One row per ledger entry with its upload status.
WITH l AS (SELECT string_split(substr(path, 21), '/') AS parts, unnest(map_entries(assets_ids)) AS e FROM asset_ledgers)
SELECT parts[1] AS dataset, parts[2] AS sequence, e.key AS global_id, e.value.local_file, e.value.label,
       e.value.uuid, e.value.s3_url,
       CASE WHEN coalesce(e.value.uuid = 'UPLOAD_FAIL' OR e.value.s3_url = 'UPLOAD_FAIL', false) THEN 'failed' ELSE 'ok' END AS status
FROM l
