-- The worker and the phase durations that each log reports.
-- uses: log_line_tokens
SELECT workflow, file_name,
    first(assigned ORDER BY line_no) FILTER (starts_with(line, 'HOSTNAME=')) AS name,
    upper(first(assigned ORDER BY line_no) FILTER (starts_with(line, 'SITE_NAME='))) AS site,
    first(seconds ORDER BY line_no)
        FILTER (contains(line, '] Input download')) AS download_duration,
    first(seconds ORDER BY line_no)
        FILTER (contains(line, '] Execution time:')) AS compute_duration,
    first(seconds ORDER BY line_no) FILTER (contains(line, '] Results upload')) AS upload_duration,
    first(seconds ORDER BY line_no) FILTER (contains(line, '] Total running')) AS total_duration,
    first(seconds ORDER BY line_no) FILTER (contains(line, '] Total running time:')) AS log_seconds
FROM log_line_tokens
GROUP BY workflow, file_name
