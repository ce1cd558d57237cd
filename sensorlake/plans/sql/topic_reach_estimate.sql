-- Distinct logs and recordings per topic (exact).
SELECT topic, count(DISTINCT file) AS n_files, count(DISTINCT recording) AS n_recordings FROM messages GROUP BY topic
