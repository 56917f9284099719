-- The transfer lines of the complete logs.
-- uses: log_transfer_lines, log_machine_facts
SELECT workflow, file_name, line_no, ts, job_id,
    CASE kind
        WHEN 'upload' THEN name
        WHEN 'download' THEN logged_source
        ELSE nullif(split_part(logged_source, ':', 1), '')
    END AS source,
    if(kind = 'download', name, logged_destination) AS destination,
    file_size, time_ms, job_type, site_name,
    CASE
        WHEN kind = 'download' THEN 2
        WHEN kind = 'replication' THEN 3
        WHEN file_size = 12 THEN 0
        ELSE 1
    END AS up_down
FROM log_transfer_lines JOIN log_machine_facts USING (workflow, file_name)
