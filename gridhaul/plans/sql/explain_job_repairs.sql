-- The completed jobs without a worker, and what their logs say instead.
-- uses: job_timeline, log_phases
SELECT j.workflow, job_id,
    CASE
        WHEN p.name IS NOT NULL THEN 'repaired' WHEN l.content IS NULL THEN 'no_log' ELSE 'no_host'
    END AS outcome,
    p.name,
    CASE WHEN outcome = 'repaired' THEN list_where(
        ['site', 'download_duration', 'compute_duration', 'upload_duration', 'total_duration'],
        [p.site IS NULL, p.download_duration IS NULL, p.compute_duration IS NULL,
            p.upload_duration IS NULL, p.total_duration IS NULL]
    ) END AS unknown,
    CASE WHEN outcome = 'repaired' THEN p.total_duration - j.total_duration END AS drift_seconds
FROM job_timeline j
LEFT JOIN job_logs l ON l.workflow = j.workflow AND l.file_name = log_file || '.sh.out'
LEFT JOIN log_phases p ON p.workflow = l.workflow AND p.file_name = l.file_name
WHERE j.name IS NULL
