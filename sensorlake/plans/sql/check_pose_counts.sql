-- Frame and pose counts per sequence directory, and whether they agree.
WITH f AS (
  SELECT string_split(substr(path, 21), '/') AS parts, regexp_extract(path, '[^/]*$', 0) AS name, content
  FROM trajectory_files WHERE ends_with(path, '.tum')),
c AS (SELECT parts[1] AS dataset, parts[2] AS sequence, arg_min(content, name) AS content FROM f GROUP BY 1, 2),
l AS (SELECT dataset, sequence,
             regexp_replace(replace(string_split(content, chr(10))[i], chr(13), ''), '^\s+|\s+$', '', 'g') AS t
      FROM c, range(1, len(string_split(content, chr(10))) + 1) r(i)),
k AS (SELECT dataset, sequence, regexp_split_to_array(t, '[ \t]+') AS fields FROM l WHERE t <> '' AND NOT starts_with(t, '#')),
p AS (SELECT c.dataset, c.sequence, count(k.fields) AS n_poses,
             coalesce(bool_and(len(fields) = 8 AND len(list_filter(fields, lambda x: NOT regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))) = 0), true) AS parse_ok
      FROM c LEFT JOIN k USING (dataset, sequence) GROUP BY 1, 2),
e AS (SELECT string_split(substr(path, 21), '/')[1] AS dataset, string_split(substr(path, 21), '/')[2] AS sequence,
             coalesce(len(time_sync_groups), 0) AS n_frames FROM export_manifests),
j AS (SELECT coalesce(e.dataset, p.dataset) AS dataset, coalesce(e.sequence, p.sequence) AS sequence,
             CAST(coalesce(n_frames, 0) AS INTEGER) AS n_frames, CAST(coalesce(n_poses, 0) AS INTEGER) AS n_poses,
             coalesce(parse_ok, true) AS parse_ok
      FROM e FULL JOIN p ON e.dataset = p.dataset AND e.sequence = p.sequence)
SELECT *, n_frames = n_poses AND parse_ok AS ok,
       CASE WHEN n_frames = n_poses AND parse_ok THEN NULL WHEN n_frames <> n_poses THEN 'InvalidPoseCountError'
            ELSE 'malformed_trajectory' END AS error
FROM j
