-- Sequences whose smallest-named trajectory file has a malformed pose line, with the first such line.
WITH f AS (
  SELECT path, string_split(substr(path, 21), '/') AS parts, regexp_extract(path, '[^/]*$', 0) AS name, content
  FROM trajectory_files WHERE ends_with(path, '.tum')),
c AS (SELECT parts[1] AS dataset, parts[2] AS sequence, arg_min(path, name) AS path, arg_min(content, name) AS content
      FROM f GROUP BY 1, 2),
l AS (SELECT dataset, sequence, path, i AS line_no,
             regexp_replace(replace(string_split(content, chr(10))[i], chr(13), ''), '^\s+|\s+$', '', 'g') AS t
      FROM c, range(1, len(string_split(content, chr(10))) + 1) r(i)),
k AS (SELECT *, regexp_split_to_array(t, '[ \t]+') AS fields FROM l WHERE t <> '' AND NOT starts_with(t, '#')),
bad AS (SELECT * FROM k WHERE NOT (len(fields) = 8 AND len(list_filter(fields, lambda x: NOT regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))) = 0))
SELECT dataset, sequence, path, CAST(min(line_no) AS INTEGER) AS line_no, arg_min(t, line_no) AS line FROM bad GROUP BY 1, 2, 3
