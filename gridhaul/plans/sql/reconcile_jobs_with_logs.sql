-- Jobs and logs side by side, with the first disagreement.
-- uses: job_seconds, log_phases
SELECT coalesce(j.workflow, l.workflow) AS workflow, job_id, l.file_name AS log_name, status,
    end_s - download_s AS table_seconds, log_seconds,
    CASE
        WHEN j.workflow IS NULL THEN 'no_job'
        WHEN l.workflow IS NULL THEN 'no_log'
        WHEN NOT contains(content, '] Total running time:') THEN 'incomplete_log'
        WHEN status <> 'COMPLETED' THEN 'not_completed'
        WHEN table_seconds - log_seconds IS NULL THEN 'no_time'
        WHEN abs(table_seconds - log_seconds) > 1 THEN 'time_differs'
        ELSE 'ok'
    END AS finding
FROM job_seconds j
FULL JOIN (
    SELECT * FROM job_logs LEFT JOIN log_phases USING (workflow, file_name)
    WHERE ends_with(file_name, '.sh.out')
) l ON l.workflow = j.workflow AND l.file_name = j.file_name || '.sh.out'
