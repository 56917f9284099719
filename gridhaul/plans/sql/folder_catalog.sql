-- The first sound line of each input file in the result folders.
-- uses: load_catalog_csv
SELECT * REPLACE (array_to_string(locations, ':') AS locations) FROM load_catalog_csv
WHERE status = 'ok'
QUALIFY line_no = min(line_no) OVER (PARTITION BY workflow, file_path)
