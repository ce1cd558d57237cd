-- Splits at sorted positions 1..3 of every directory, merged per profile in (log time, split position, ordinal) order.
WITH logs AS (
  SELECT substr(path, 24) AS rel_path,
         CASE WHEN contains(substr(path, 24), '/') THEN regexp_extract(substr(path, 24), '^(.*)/[^/]*$', 1) ELSE '' END AS recording,
         regexp_extract(path, '[^/]*$', 0) AS name
  FROM log_files WHERE starts_with(path, 'file:/fleet/recordings/') AND ends_with(path, '.mcap')
    AND NOT list_contains(string_split(path, '/'), 'compressed_rosbags')),
k AS (SELECT *, row_number() OVER (PARTITION BY recording ORDER BY TRY_CAST(nullif(regexp_extract(regexp_replace(name, '\.mcap$', ''), '_([0-9]+)$', 1), '') AS BIGINT) ASC NULLS LAST, name) - 1 AS pos FROM logs),
sel AS (SELECT * FROM k WHERE pos BETWEEN 1 AND 3),
base AS (SELECT recording, regexp_extract(arg_min(name, pos), '^(.*)_[^_]*$', 1) AS base FROM sel GROUP BY recording),
m AS (SELECT DISTINCT ON (file, ordinal) * FROM messages WHERE file IN (SELECT rel_path FROM sel)),
t AS (SELECT p.uri, base.base || '_' || p.uri || '_1-3' AS output_name, sel.pos AS split_pos, m.*
      FROM m JOIN sel ON m.file = sel.rel_path JOIN base ON base.recording = sel.recording JOIN merge_profiles p ON
        (coalesce(p.all_topics, false) OR coalesce(list_contains(p.topics, m.topic), false)
         OR coalesce(list_contains(p.topic_types, m.msg_type), false)
         OR (coalesce(p.regex, '') <> '' AND regexp_matches(m.topic, p.regex)))
        AND NOT (coalesce(list_contains(p.exclude_topics, m.topic), false)
                 OR coalesce(list_contains(p.exclude_topic_types, m.msg_type), false)
                 OR (coalesce(p.exclude_regex, '') <> '' AND regexp_matches(m.topic, p.exclude_regex))))
SELECT uri, output_name, row_number() OVER (PARTITION BY uri, output_name ORDER BY log_time_ns, split_pos, ordinal) - 1 AS merge_pos,
       file, ordinal, topic, msg_type, log_time_ns, payload
FROM t
