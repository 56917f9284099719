-- The archived workers after a refresh.
-- uses: append_new_workers
SELECT * EXCLUDE (is_new) FROM append_new_workers
