-- One edge per listed transform of every static transform payload, in list order.
WITH m AS (SELECT DISTINCT ON (file, ordinal) * FROM messages WHERE msg_type = 'tf2_msgs/msg/TFMessage'),
j AS (SELECT recording, file, ordinal, log_time_ns, decode(payload) AS doc FROM m),
e AS (SELECT recording, file, ordinal, log_time_ns, i - 1 AS edge_pos,
             json_extract(doc, '$.transforms[' || (i - 1) || ']') AS t
      FROM j, range(1, CAST(json_array_length(doc, '$.transforms') AS BIGINT) + 1) r(i))
SELECT recording, file, ordinal, log_time_ns, CAST(edge_pos AS INTEGER) AS edge_pos,
       json_extract_string(t, '$.parent_frame') AS parent_frame, json_extract_string(t, '$.child_frame') AS child_frame,
       CAST(json_extract(t, '$.transform.x') AS DOUBLE) AS x, CAST(json_extract(t, '$.transform.y') AS DOUBLE) AS y,
       CAST(json_extract(t, '$.transform.z') AS DOUBLE) AS z, CAST(json_extract(t, '$.transform.qx') AS DOUBLE) AS qx,
       CAST(json_extract(t, '$.transform.qy') AS DOUBLE) AS qy, CAST(json_extract(t, '$.transform.qz') AS DOUBLE) AS qz,
       CAST(json_extract(t, '$.transform.qw') AS DOUBLE) AS qw
FROM e
