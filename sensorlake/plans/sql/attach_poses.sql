-- Frame i takes pose i, for sequences whose parsed pose count equals their frame count.
WITH f AS (
  SELECT string_split(substr(path, 21), '/') AS parts, regexp_extract(path, '[^/]*$', 0) AS name, content
  FROM trajectory_files WHERE ends_with(path, '.tum')),
c AS (SELECT parts[1] AS dataset, parts[2] AS sequence, arg_min(content, name) AS content FROM f GROUP BY 1, 2),
l AS (SELECT dataset, sequence, i AS line_no,
             regexp_replace(replace(string_split(content, chr(10))[i], chr(13), ''), '^\s+|\s+$', '', 'g') AS t
      FROM c, range(1, len(string_split(content, chr(10))) + 1) r(i)),
k AS (SELECT dataset, sequence, line_no, regexp_split_to_array(t, '[ \t]+') AS fields FROM l WHERE t <> '' AND NOT starts_with(t, '#')),
v AS (SELECT *, len(fields) = 8 AND len(list_filter(fields, lambda x: NOT regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))) = 0 AS ok FROM k),
good AS (SELECT dataset, sequence, count(*) AS n FROM v GROUP BY 1, 2 HAVING bool_and(ok)),
poses AS (SELECT dataset, sequence, row_number() OVER (PARTITION BY dataset, sequence ORDER BY line_no) - 1 AS idx, fields FROM v),
e AS (SELECT string_split(substr(path, 21), '/') AS parts, time_sync_groups AS g FROM export_manifests),
fr AS (SELECT parts[1] AS dataset, parts[2] AS sequence, i - 1 AS idx, g[i].stamp.sec * 1000000000 + g[i].stamp.nanosec AS stamp_ns,
              len(g) AS n FROM e, range(1, coalesce(len(g), 0) + 1) t(i))
SELECT fr.dataset, fr.sequence, CAST(fr.idx AS INTEGER) AS frame_idx, stamp_ns,
       CAST(fields[2] AS DOUBLE) AS x, CAST(fields[3] AS DOUBLE) AS y, CAST(fields[4] AS DOUBLE) AS z,
       CAST(fields[5] AS DOUBLE) AS qx, CAST(fields[6] AS DOUBLE) AS qy, CAST(fields[7] AS DOUBLE) AS qz, CAST(fields[8] AS DOUBLE) AS qw
FROM fr JOIN good ON fr.dataset = good.dataset AND fr.sequence = good.sequence AND fr.n = good.n
JOIN poses ON poses.dataset = fr.dataset AND poses.sequence = fr.sequence AND poses.idx = fr.idx
