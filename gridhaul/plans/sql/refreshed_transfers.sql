-- The archived transfers after a refresh.
-- uses: resume_transfer_extraction
SELECT * EXCLUDE (is_new) FROM resume_transfer_extraction
