-- The arguments of one replay per modelled workflow and scenario.
-- uses: generate_run_parameters, transfer_timeline
SELECT workflow, unnest(['Avg_cluster_bypass', 'Corr_Max_cluster_bypass']) AS scenario,
    'simgrid_files/platform_' || workflow || '_' || scenario || '.xml' AS platform_file,
    'simgrid_files/deployment_' || workflow || '_2.xml' AS deployment_file,
    [
        particles, gate_jobs, sos_time, merge_jobs, cpu_merge_time, events_per_second, 3, 10000000
    ]::VARCHAR[] AS arguments
FROM generate_run_parameters
WHERE replay AND workflow IN (SELECT workflow FROM transfer_timeline)
