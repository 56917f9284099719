-- The completed jobs without a worker whose log names one.
-- uses: job_timeline, log_phases
SELECT j.workflow, j.job_id, l.name, l.site,
    l.download_duration, l.compute_duration, l.upload_duration, l.total_duration
FROM job_timeline j
JOIN log_phases l ON l.workflow = j.workflow AND l.file_name = j.log_file || '.sh.out'
WHERE j.name IS NULL AND l.name IS NOT NULL
