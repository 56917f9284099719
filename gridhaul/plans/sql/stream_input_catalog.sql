-- A stream of logs ends with the catalog of all of them.
-- uses: extract_input_catalog
SELECT * FROM extract_input_catalog
