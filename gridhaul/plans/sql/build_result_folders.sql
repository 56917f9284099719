-- The files of each workflow's result folder, and the rows that they hold.
-- uses: extract_job_dump as job_dumps, extracted_workers as worker_nodes
-- uses: extract_file_transfers as file_transfers, extract_input_catalog as input_catalog
-- uses: extract_real_times, generate_deployment, generate_platform
SELECT workflow, workflow || '/' || replace(file, '*', workflow) AS path,
    sum(records)::BIGINT AS records
FROM (
    SELECT workflow, 0 AS records, unnest([
        'csv_files/db_dump.csv', 'csv_files/worker_nodes.csv', 'csv_files/file_transfer.csv',
        'timings/real_times.csv', 'simgrid_files/LfcCatalog_*.csv'
    ]) AS file
    FROM (SELECT workflow FROM job_logs UNION SELECT workflow FROM jobs_raw)
    UNION ALL SELECT workflow, 1, 'csv_files/db_dump.csv' FROM job_dumps
    UNION ALL SELECT workflow, 1, 'csv_files/worker_nodes.csv' FROM worker_nodes
    UNION ALL SELECT workflow, 1, 'csv_files/file_transfer.csv' FROM file_transfers
    UNION ALL SELECT workflow, 1, 'timings/real_times.csv' FROM extract_real_times
    UNION ALL SELECT workflow, 1, 'simgrid_files/LfcCatalog_*.csv' FROM input_catalog
    UNION ALL
    SELECT workflow, 1, 'simgrid_files/platform_*_' || scenario || '.xml' FROM generate_platform
    UNION ALL
    SELECT workflow, 1, 'simgrid_files/deployment_' || ['*.xml', '*_2.xml'][version]
    FROM generate_deployment
)
GROUP BY workflow, file
