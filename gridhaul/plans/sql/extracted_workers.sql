-- The extracted workers with the columns of the archive.
-- uses: extract_worker_nodes
SELECT * EXCLUDE (first_log) FROM extract_worker_nodes
