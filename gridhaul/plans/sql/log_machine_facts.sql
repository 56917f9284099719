-- The job and the machine of every complete log.
-- uses: log_line_tokens
SELECT workflow, file_name,
    try_cast(regexp_extract(job, '^-?[0-9]+$') AS BIGINT) AS job_id,
    nullif(split_part(file_name, '.', 1), '') AS job_type,
    ts, name, cores::INTEGER AS cores,
    coalesce(bogomips, '') || 'Mf' AS mips,
    CASE WHEN regexp_matches(speed, '[A-Za-z]bps') THEN speed ELSE '1000Mbps' END AS net_speed,
    upper(site) AS site_name,
    nullif(string_split(name, '.')[-1], '') AS country,
    CASE WHEN default_se <> 'DPM_HOST' THEN default_se ELSE dpm_host END AS close_se
FROM (
    SELECT workflow, file_name,
        first(assigned ORDER BY line_no) FILTER (starts_with(line, 'JOBID=')) AS job,
        first(last_number ORDER BY line_no) FILTER (contains(line, 'START date')) AS ts,
        first(next_tokens[2] ORDER BY line_no) FILTER (contains(line, 'uname')) AS name,
        count(*) FILTER (contains(line, 'processor')) AS cores,
        first(tokens[-1] ORDER BY line_no) FILTER (contains(line, 'bogomips')) AS bogomips,
        first(tokens[3] ORDER BY line_no) FILTER (contains(line, 'NetSpeed')) AS speed,
        first(assigned ORDER BY line_no) FILTER (starts_with(line, 'SITE_NAME=')) AS site,
        first(assigned ORDER BY line_no) FILTER (starts_with(line, 'DPM_HOST=')) AS dpm_host,
        first(assigned ORDER BY line_no)
            FILTER (starts_with(line, 'VO_BIOMED_DEFAULT_SE=')) AS default_se
    FROM log_line_tokens
    GROUP BY workflow, file_name
    HAVING bool_or(contains(line, '] Total running time:'))
)
