-- One row per synchronised frame of every export manifest.
WITH e AS (SELECT string_split(substr(path, 21), '/') AS parts, time_sync_groups AS g FROM export_manifests)
SELECT parts[1] AS dataset, parts[2] AS sequence, CAST(i - 1 AS INTEGER) AS frame_idx,
       g[i].stamp.sec * 1000000000 + g[i].stamp.nanosec AS stamp_ns,
       g[i].lidar.global_id AS lidar_id, g[i].lidar.file AS lidar_file,
       coalesce(g[i].cameras, []) AS cameras
FROM e, range(1, coalesce(len(g), 0) + 1) t(i)
