-- Position i/N of each transfer in its run and its rates.
SELECT transfer_id, run_id,
       CAST(row_number() OVER (PARTITION BY run_id ORDER BY started_at, transfer_id) AS VARCHAR) || '/' ||
       CAST(count(*) OVER (PARTITION BY run_id) AS VARCHAR) AS progress,
       CASE WHEN elapsed_s <> 0 THEN size_bytes * 8 / 1073741824.0 / elapsed_s END AS gbps,
       CASE WHEN elapsed_s > 0 AND size_bytes IS NOT NULL THEN size_bytes * 8 / 1e6 / elapsed_s ELSE 0.0 END AS mbps,
       CASE WHEN floor(elapsed_s) >= 3600 THEN printf('%d hours %d minutes %d seconds', CAST(floor(elapsed_s) AS BIGINT) // 3600, (CAST(floor(elapsed_s) AS BIGINT) % 3600) // 60, CAST(floor(elapsed_s) AS BIGINT) % 60)
            WHEN floor(elapsed_s) >= 60 THEN printf('%d minutes %d seconds', CAST(floor(elapsed_s) AS BIGINT) // 60, CAST(floor(elapsed_s) AS BIGINT) % 60)
            ELSE printf('%d seconds', CAST(floor(elapsed_s) AS BIGINT)) END AS elapsed_hms
FROM transfers
