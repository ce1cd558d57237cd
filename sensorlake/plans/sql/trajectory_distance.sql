-- Path length, time span and mean speed per parsed trajectory.
WITH f AS (
  SELECT string_split(substr(path, 21), '/') AS parts, regexp_extract(path, '[^/]*$', 0) AS name, content
  FROM trajectory_files WHERE ends_with(path, '.tum')),
c AS (SELECT parts[1] AS dataset, parts[2] AS sequence, arg_min(content, name) AS content FROM f GROUP BY 1, 2),
l AS (SELECT dataset, sequence, i AS line_no,
             regexp_replace(replace(string_split(content, chr(10))[i], chr(13), ''), '^\s+|\s+$', '', 'g') AS t
      FROM c, range(1, len(string_split(content, chr(10))) + 1) r(i)),
k AS (SELECT dataset, sequence, line_no, regexp_split_to_array(t, '[ \t]+') AS fields FROM l WHERE t <> '' AND NOT starts_with(t, '#')),
v AS (SELECT *, len(fields) = 8 AND len(list_filter(fields, lambda x: NOT regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))) = 0 AS ok FROM k),
good AS (SELECT dataset, sequence FROM v GROUP BY 1, 2 HAVING bool_and(ok)),
p AS (SELECT v.dataset, v.sequence, line_no, CAST(fields[1] AS DECIMAL(19, 9)) AS ts, CAST(fields[2] AS DOUBLE) AS x,
             CAST(fields[3] AS DOUBLE) AS y, CAST(fields[4] AS DOUBLE) AS z FROM v JOIN good USING (dataset, sequence)),
s AS (SELECT *, sqrt(power(x - lag(x) OVER w, 2) + power(y - lag(y) OVER w, 2) + power(z - lag(z) OVER w, 2)) AS step
      FROM p WINDOW w AS (PARTITION BY dataset, sequence ORDER BY line_no))
SELECT dataset, sequence, CAST(count(*) AS INTEGER) AS n_poses, coalesce(sum(step), 0.0) AS path_m,
       CAST(max(ts) - min(ts) AS DOUBLE) AS duration_s,
       CASE WHEN max(ts) - min(ts) <> 0 THEN coalesce(sum(step), 0.0) / CAST(max(ts) - min(ts) AS DOUBLE) END AS mean_speed_mps
FROM s GROUP BY 1, 2
