-- The completed jobs that have a worker, or got one from their log.
-- uses: job_timeline, stream_job_repair
SELECT * FROM job_timeline WHERE name IS NOT NULL
UNION ALL
SELECT workflow, job_id, command, r.name, r.site, creation_time, queuing_duration,
    download_start, r.download_duration,
    download_start + r.download_duration, r.compute_duration,
    download_start + r.download_duration + r.compute_duration, r.upload_duration,
    r.total_duration, log_file
FROM job_timeline JOIN stream_job_repair r USING (workflow, job_id)
