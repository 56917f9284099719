-- The archived catalog with the extracted files and locations merged in.
-- uses: extract_input_catalog
SELECT workflow, file_path, file_size,
    CASE action
        WHEN 'inserted' THEN extracted
        WHEN 'updated' THEN array_to_string(old_ses || new_ses, ':')
        ELSE stored
    END AS locations,
    action
FROM (
    SELECT workflow, file_path, coalesce(s.file_size, e.file_size) AS file_size,
        s.locations AS stored, e.locations AS extracted, old_ses,
        list_filter(string_split(e.locations, ':'), lambda se: se NOT IN old_ses) AS new_ses,
        CASE
            WHEN s.file_size IS NULL THEN 'inserted'
            WHEN len(new_ses) > 0 THEN 'updated'
            ELSE 'unchanged'
        END AS action
    FROM (
        SELECT *, regexp_extract_all(coalesce(locations, ''), '[^:]+') AS old_ses FROM input_catalog
    ) s
    FULL JOIN extract_input_catalog e USING (workflow, file_path)
)
