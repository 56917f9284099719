-- Where each unsuccessful job stopped, and the whole transfer lines of its log.
-- uses: job_seconds, log_transfer_lines
SELECT j.workflow, job_id, status, grid_site AS site,
    CASE
        WHEN content IS NULL THEN 'no_log'
        WHEN content = '' THEN 'empty_log'
        WHEN contains(content, '] Total running time:') THEN 'finished'
        WHEN contains(content, '] Execution time:') THEN 'upload'
        WHEN contains(content, '] Input download') THEN 'compute'
        ELSE 'download'
    END AS stopped_in,
    coalesce(transfers, 0) AS transfers, coalesce(wasted_bytes, 0)::BIGINT AS wasted_bytes, last_se,
    greatest(download_s, running_s, upload_s, end_s) - download_s AS known_seconds
FROM job_seconds j
LEFT JOIN job_logs l ON l.workflow = j.workflow AND l.file_name = j.file_name || '.sh.out'
LEFT JOIN (
    SELECT workflow, file_name, count(*) AS transfers, sum(file_size) AS wasted_bytes,
        last(if(kind = 'download', logged_source, logged_destination) ORDER BY line_no) AS last_se
    FROM log_transfer_lines
    WHERE ends_with(line, 'ms') AND file_size IS NOT NULL AND time_ms IS NOT NULL
    GROUP BY workflow, file_name
) t ON t.workflow = l.workflow AND t.file_name = l.file_name
WHERE status IN ('ERROR', 'STALLED', 'CANCELLED')
