-- The archived catalog after a refresh.
-- uses: upsert_input_catalog
SELECT * EXCLUDE (action) FROM upsert_input_catalog
