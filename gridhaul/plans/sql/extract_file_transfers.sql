-- The uploads and downloads that have every field, numbered in log order.
-- uses: log_transfer_records, complete_host_names
SELECT workflow,
    row_number() OVER (PARTITION BY workflow ORDER BY file_name, up_down = 2, line_no) AS seq,
    ts, job_id, source, destination, file_size, time_ms, job_type, site_name, up_down
FROM (
    SELECT r.* REPLACE (
        CASE WHEN up_down <> 2 AND candidates >= 0 THEN full_name ELSE source END AS source,
        CASE WHEN up_down = 2 AND candidates >= 0 THEN full_name ELSE destination END AS destination
    )
    FROM log_transfer_records r
    LEFT JOIN complete_host_names c
        ON c.workflow = r.workflow AND c.name = if(up_down = 2, destination, source)
    WHERE up_down <> 3
)
WHERE COLUMNS(*) IS NOT NULL
