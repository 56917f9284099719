-- The rows of the archive and of its products after a refresh.
-- uses: refreshed_jobs, refreshed_workers, refreshed_transfers, refreshed_catalog
-- uses: refreshed_jobs as job_dumps, refreshed_workers as worker_nodes
-- uses: refreshed_transfers as file_transfers, refreshed_catalog as input_catalog, archive_rows
SELECT * FROM archive_rows
