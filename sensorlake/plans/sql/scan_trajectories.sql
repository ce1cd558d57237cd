-- One pose per kept line of each sequence's smallest-named trajectory file; malformed files give nothing.
WITH f AS (
  SELECT string_split(substr(path, 21), '/') AS parts, regexp_extract(path, '[^/]*$', 0) AS name, content
  FROM trajectory_files WHERE ends_with(path, '.tum')),
c AS (SELECT parts[1] AS dataset, parts[2] AS sequence, arg_min(content, name) AS content FROM f GROUP BY 1, 2),
l AS (SELECT dataset, sequence, i AS line_no,
             regexp_replace(replace(string_split(content, chr(10))[i], chr(13), ''), '^\s+|\s+$', '', 'g') AS t
      FROM c, range(1, len(string_split(content, chr(10))) + 1) r(i)),
k AS (SELECT dataset, sequence, line_no, regexp_split_to_array(t, '[ \t]+') AS fields FROM l
      WHERE t <> '' AND NOT starts_with(t, '#')),
v AS (SELECT *, len(fields) = 8 AND len(list_filter(fields, lambda x: NOT regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))) = 0 AS ok FROM k),
good AS (SELECT dataset, sequence FROM v GROUP BY 1, 2 HAVING bool_and(ok))
SELECT v.dataset, v.sequence, CAST(row_number() OVER (PARTITION BY v.dataset, v.sequence ORDER BY line_no) - 1 AS INTEGER) AS pose_idx,
       CAST(fields[1] AS DECIMAL(19, 9)) AS timestamp, CAST(fields[2] AS DOUBLE) AS x, CAST(fields[3] AS DOUBLE) AS y,
       CAST(fields[4] AS DOUBLE) AS z, CAST(fields[5] AS DOUBLE) AS qx, CAST(fields[6] AS DOUBLE) AS qy,
       CAST(fields[7] AS DOUBLE) AS qz, CAST(fields[8] AS DOUBLE) AS qw
FROM v JOIN good USING (dataset, sequence)
