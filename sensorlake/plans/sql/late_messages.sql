-- Messages logged after a later-stamped message with a smaller ordinal in the same file.
WITH m AS (SELECT DISTINCT file, ordinal, topic, log_time_ns FROM messages),
p AS (SELECT *, max(log_time_ns) OVER (PARTITION BY file ORDER BY ordinal ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM m)
SELECT file, ordinal, topic, log_time_ns, prior - log_time_ns AS lateness_ns FROM p WHERE prior > log_time_ns
