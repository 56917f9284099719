-- Every row of the archive and its products, as text without doubles; links keep their bandwidth.
-- uses: generate_deployment, generate_platform, generate_run_parameters, workflow_report
SELECT workflow, 'generate_platform' AS table_name,
    json_array(scenario, kind, id, src, dst, latency_us, links)::TEXT AS content,
    if(kind = 'link', [scenario, id], NULL) AS link, bandwidth_bps
FROM generate_platform
UNION ALL BY NAME (
    SELECT workflow, 'job_dumps' AS table_name, to_json(t)::TEXT AS content
    FROM (SELECT DISTINCT * FROM job_dumps) t
    UNION ALL
    SELECT workflow, 'worker_nodes', to_json(t) FROM (SELECT DISTINCT * FROM worker_nodes) t
    UNION ALL
    SELECT workflow, 'file_transfers', to_json(t) FROM (SELECT DISTINCT * FROM file_transfers) t
    UNION ALL SELECT workflow, 'input_catalog', to_json(t) FROM input_catalog t
    UNION ALL SELECT workflow, 'generate_deployment', to_json(t) FROM generate_deployment t
    UNION ALL SELECT workflow, 'generate_run_parameters', to_json(t) FROM generate_run_parameters t
    UNION ALL SELECT workflow, 'workflow_report', json_array(measure, n) FROM workflow_report
)
