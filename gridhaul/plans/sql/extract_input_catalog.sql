-- Each input file with its first size and its SEs in the order first seen.
-- uses: log_input_sightings
SELECT workflow, file_path,
    first(file_size ORDER BY file_name, line_no) AS file_size,
    string_agg(se, ':' ORDER BY file_name, line_no) AS locations
FROM (
    SELECT * FROM log_input_sightings
    QUALIFY row_number() OVER (PARTITION BY workflow, file_path, se ORDER BY file_name, line_no) = 1
)
GROUP BY workflow, file_path
