-- The phases of each completed job.
-- uses: job_seconds
SELECT workflow, job_id, command,
    nullif(nullif(node_name, 'null'), 'NULL') AS name,
    upper(nullif(nullif(node_site, 'null'), 'NULL')) AS site,
    queued_s - origin AS creation_time,
    download_s - queued_s AS queuing_duration,
    download_s - origin AS download_start,
    running_s - download_s AS download_duration,
    running_s - origin AS compute_start,
    upload_s - running_s AS compute_duration,
    upload_s - origin AS upload_start,
    end_s - upload_s AS upload_duration,
    end_s - download_s AS total_duration,
    file_name AS log_file
FROM (SELECT *, min(queued_s) OVER (PARTITION BY workflow) AS origin FROM job_seconds)
WHERE status = 'COMPLETED'
