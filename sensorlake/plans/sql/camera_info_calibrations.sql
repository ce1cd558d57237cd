-- Intrinsics and distortion from every CameraInfo JSON payload, copies counted once.
WITH m AS (SELECT DISTINCT ON (file, ordinal) * FROM messages WHERE msg_type = 'sensor_msgs/msg/CameraInfo'),
j AS (SELECT *, decode(payload) AS doc FROM m)
SELECT recording, file, ordinal, topic, log_time_ns, string_split(topic, '/')[-2] AS camera,
       json_extract_string(doc, '$.frame_id') AS frame_id,
       CAST(json_extract(doc, '$.k[0]') AS DOUBLE) AS fx, CAST(json_extract(doc, '$.k[4]') AS DOUBLE) AS fy,
       CAST(json_extract(doc, '$.k[2]') AS DOUBLE) AS cx, CAST(json_extract(doc, '$.k[5]') AS DOUBLE) AS cy,
       CAST(json_extract(doc, '$.d[0]') AS DOUBLE) AS k1, CAST(json_extract(doc, '$.d[1]') AS DOUBLE) AS k2,
       CAST(json_extract(doc, '$.d[2]') AS DOUBLE) AS p1, CAST(json_extract(doc, '$.d[3]') AS DOUBLE) AS p2,
       CAST(json_extract(doc, '$.d[4]') AS DOUBLE) AS k3
FROM j
