-- The download and upload seconds of each complete log.
-- uses: log_machine_facts, log_transfer_records
SELECT workflow, file_name, m.job_id,
    coalesce(sum(time_ms) FILTER (up_down = 2), 0) / 1000 AS download_seconds,
    coalesce(sum(time_ms) FILTER (up_down = 1), 0) / 1000 AS upload_seconds
FROM log_machine_facts m LEFT JOIN log_transfer_records USING (workflow, file_name)
GROUP BY workflow, file_name, m.job_id
