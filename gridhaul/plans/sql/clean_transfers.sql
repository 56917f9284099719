-- The transfers as the statistics show them.
-- uses: charted_transfers
SELECT workflow, seq, job_id,
    job_id - min(job_id) OVER (PARTITION BY workflow) AS job_offset,
    job_type, site_name,
    CASE up_down
        WHEN 0 THEN 'test' WHEN 1 THEN 'upload' WHEN 2 THEN 'download' WHEN 3 THEN 'replication'
    END AS kind,
    file_size, time_ms / 1000 AS seconds,
    string_split(source, '.')[1] AS src_prefix, string_split(source, '.')[-1] AS src_suffix,
    string_split(destination, '.')[1] AS dst_prefix,
    string_split(destination, '.')[-1] AS dst_suffix
FROM charted_transfers
