-- The typed lines of the catalogs, with their status.
SELECT workflow, line_no,
    CASE
        WHEN len(f) <> 3 THEN 'field_count'
        WHEN try_cast(regexp_extract(f[2], '^[0-9]+$') AS BIGINT) IS NULL THEN 'bad_number'
        WHEN f[1] = '' THEN 'missing_field'
        ELSE 'ok'
    END AS status,
    CASE WHEN status = 'ok' THEN f[1] END AS file_path,
    CASE WHEN status = 'ok' THEN f[2]::BIGINT END AS file_size,
    CASE WHEN status = 'ok' THEN regexp_extract_all(f[3], '[^:]+') END AS locations
FROM (SELECT *, string_split(line, ',') AS f FROM csv_lines)
WHERE file_name = 'catalog.csv' AND line <> ''
