-- Gap or overlap between consecutive splits of each recording.
WITH f AS (SELECT recording, file, min(log_time_ns) AS s, max(log_time_ns) AS e FROM messages GROUP BY ALL),
k AS (SELECT *, regexp_extract(file, '[^/]*$', 0) AS name,
             TRY_CAST(nullif(regexp_extract(regexp_replace(regexp_extract(file, '[^/]*$', 0), '\.mcap$', ''), '_([0-9]+)$', 1), '') AS BIGINT) AS n FROM f),
o AS (SELECT *, lead(file) OVER w AS next_file, lead(s) OVER w AS next_start_ns FROM k
      WINDOW w AS (PARTITION BY recording ORDER BY n ASC NULLS LAST, name))
SELECT recording, file AS prev_file, next_file, e AS prev_end_ns, next_start_ns, next_start_ns - e AS gap_ns
FROM o WHERE next_file IS NOT NULL
