-- The deployments that the result folders give.
-- uses: folder_transfers as file_transfers, folder_jobs as job_dumps
-- uses: folder_catalog as input_catalog, generate_deployment
SELECT * FROM generate_deployment
