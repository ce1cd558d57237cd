-- Every message tagged with each merge profile that selects it.
WITH m AS (SELECT DISTINCT file, ordinal, topic, msg_type FROM messages)
SELECT p.uri, m.file, m.ordinal, m.topic, m.msg_type
FROM m JOIN merge_profiles p ON
  (coalesce(p.all_topics, false) OR coalesce(list_contains(p.topics, m.topic), false)
   OR coalesce(list_contains(p.topic_types, m.msg_type), false)
   OR (coalesce(p.regex, '') <> '' AND regexp_matches(m.topic, p.regex)))
  AND NOT (coalesce(list_contains(p.exclude_topics, m.topic), false)
           OR coalesce(list_contains(p.exclude_topic_types, m.msg_type), false)
           OR (coalesce(p.exclude_regex, '') <> '' AND regexp_matches(m.topic, p.exclude_regex)))
