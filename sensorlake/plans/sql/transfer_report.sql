-- Files, attempts, failures, upload, wall and idle time per run.
WITH f AS (SELECT run_id, src_path, max(job) AS job, count(*) AS n_att, bool_or(status = 'ok') AS any_ok,
                  sum(elapsed_s) AS secs, sum(CASE WHEN status = 'ok' THEN size_bytes END) AS ok_bytes,
                  max((epoch_us(run_finished_at) - epoch_us(run_started_at)) / 1e6) AS wall_s
           FROM transfers GROUP BY run_id, src_path)
SELECT run_id, max(job) AS job, count(*) AS n_files, sum(n_att) AS n_attempts, count(*) FILTER (WHERE NOT any_ok) AS n_failed,
       sum(secs) AS upload_s, max(wall_s) AS wall_s, greatest(max(wall_s) - sum(secs), 0.0) AS idle_s,
       CAST(sum(ok_bytes) AS BIGINT) AS bytes_ok
FROM f GROUP BY run_id
