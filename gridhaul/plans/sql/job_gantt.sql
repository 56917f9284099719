-- The four phases of each job.
-- uses: distinct_jobs
SELECT workflow, job_id, unnest(['Queuing', 'Download', 'Computing', 'Upload']) AS step, job_seq,
    job_id - min(job_id) OVER (PARTITION BY workflow) AS job_offset,
    command = 'merge.sh' AS is_merge,
    unnest([creation_time, download_start, compute_start, upload_start]) AS start_s,
    unnest([
        download_start,
        download_start + download_duration,
        compute_start + compute_duration,
        upload_start + upload_duration
    ]) AS end_s,
    download_start + total_duration AS job_end_s
FROM distinct_jobs
