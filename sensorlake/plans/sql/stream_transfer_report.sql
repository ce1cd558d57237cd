-- Final state of the streamed per-run report: the same as over the whole table.
WITH t AS (SELECT DISTINCT ON (transfer_id) * FROM transfers),
f AS (SELECT run_id, src_path, max(job) AS job, bool_or(status = 'ok') AS any_ok, sum(elapsed_s) AS secs,
             max((epoch_us(run_finished_at) - epoch_us(run_started_at)) / 1e6) AS wall_s FROM t GROUP BY 1, 2)
SELECT run_id, max(job) AS job, count(*) AS n_files, count(*) FILTER (WHERE NOT any_ok) AS n_failed, sum(secs) AS upload_s,
       max(wall_s) AS wall_s, greatest(max(wall_s) - sum(secs), 0.0) AS idle_s
FROM f GROUP BY run_id
