-- The typed lines of the transfer files, with their status.
SELECT workflow, line_no,
    CASE
        WHEN fault IS NOT NULL THEN fault
        WHEN list_count(v) < 9 THEN 'missing_field'
        WHEN v[9]::INTEGER NOT IN (0, 1, 2, 3) THEN 'bad_kind'
        ELSE 'ok'
    END AS status,
    v[1]::BIGINT AS ts, v[2]::BIGINT AS job_id, v[3] AS source, v[4] AS destination,
    v[5]::BIGINT AS file_size, v[6]::BIGINT AS time_ms, v[7] AS job_type, v[8] AS site_name,
    v[9]::INTEGER AS up_down
FROM (
    SELECT *,
        CASE
            WHEN len(f) <> 9 THEN 'field_count'
            WHEN list_bool_or(list_transform(
                [f[1], f[2], f[5], f[6], f[9]],
                lambda x: x <> '' AND try_cast(regexp_extract(x, '^-?[0-9]+$') AS BIGINT) IS NULL
            )) OR (f[9] <> '' AND try_cast(f[9] AS INTEGER) IS NULL) THEN 'bad_number'
        END AS fault,
        CASE WHEN fault IS NULL THEN list_transform(f, lambda x: nullif(x, '')) END AS v
    FROM (SELECT *, string_split(line, ',') AS f FROM csv_lines)
    WHERE file_name = 'file_transfer.csv' AND line <> '' AND NOT starts_with(line, 'Timestamp,')
)
