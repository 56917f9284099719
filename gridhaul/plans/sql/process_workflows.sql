-- The rows that each workflow gets when models are built from its extracted tables.
-- uses: extract_job_dump as job_dumps, extracted_workers as worker_nodes
-- uses: extract_file_transfers as file_transfers, extract_input_catalog as input_catalog
-- uses: extract_real_times, generate_deployment, generate_platform, generate_run_parameters
SELECT workflow,
    (SELECT count(*) FROM job_logs WHERE workflow = w.workflow AND file_name LIKE '%.sh.out')
        AS logs,
    (SELECT count(*) FROM job_dumps WHERE workflow = w.workflow) AS jobs,
    (SELECT count(*) FROM worker_nodes WHERE workflow = w.workflow) AS workers,
    (SELECT count(*) FROM file_transfers WHERE workflow = w.workflow) AS transfers,
    (SELECT count(*) FROM input_catalog WHERE workflow = w.workflow) AS catalog_files,
    (SELECT count(*) FROM extract_real_times WHERE workflow = w.workflow) AS timings,
    (SELECT count(*) FROM generate_deployment WHERE workflow = w.workflow) AS processes,
    (SELECT count(*) FROM generate_platform WHERE workflow = w.workflow) AS platform_elements,
    coalesce((SELECT max(gate_jobs) FROM generate_run_parameters WHERE workflow = w.workflow), 0)
        AS gate_jobs
FROM (SELECT workflow FROM job_logs UNION SELECT workflow FROM jobs_raw) w
