-- The files of each workflow, counted by state.
SELECT workflow,
    count(*) FILTER (is_log) AS logs,
    count(*) FILTER (is_log AND complete) AS complete_logs,
    count(*) FILTER (is_log AND NOT complete) AS incomplete_logs,
    count(*) FILTER (is_log AND content = '') AS empty_logs,
    count(*) FILTER (NOT is_log) AS other_files,
    coalesce(sum(strlen(content)) FILTER (is_log), 0)::BIGINT AS log_bytes
FROM (
    SELECT *, ends_with(file_name, '.sh.out') AS is_log,
        contains(content, '] Total running time:') AS complete
    FROM job_logs
)
GROUP BY workflow
