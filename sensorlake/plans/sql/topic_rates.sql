-- Message rate and lower-median gap per (file, topic).
WITH m AS (SELECT DISTINCT file, ordinal, topic, log_time_ns FROM messages),
g AS (SELECT file, topic, log_time_ns,
             log_time_ns - lag(log_time_ns) OVER (PARTITION BY file, topic ORDER BY log_time_ns, ordinal) AS gap FROM m)
SELECT file, topic, count(*) AS n_messages, max(log_time_ns) - min(log_time_ns) AS span_ns,
       CASE WHEN max(log_time_ns) - min(log_time_ns) <> 0
            THEN (count(*) - 1) / ((max(log_time_ns) - min(log_time_ns)) / 1e9) END AS rate_hz,
       CAST(quantile_disc(gap, 0.5) AS BIGINT) AS median_gap_ns
FROM g GROUP BY file, topic
