-- The typed lines of the worker files, with their status.
SELECT workflow, line_no, status,
    v[1]::BIGINT AS ts, v[2] AS name, v[3]::INTEGER AS cores, v[4] AS mips, v[5] AS net_speed,
    v[6] AS site_name, v[7] AS country, v[8] AS close_se
FROM (
    SELECT *,
        CASE
            WHEN len(f) <> 8 THEN 'field_count'
            WHEN f[1] <> '' AND try_cast(regexp_extract(f[1], '^-?[0-9]+$') AS BIGINT) IS NULL
                OR f[3] <> '' AND try_cast(regexp_extract(f[3], '^-?[0-9]+$') AS INTEGER) IS NULL
                THEN 'bad_number'
            ELSE 'ok'
        END AS status,
        CASE WHEN status = 'ok' THEN list_transform(f, lambda x: nullif(x, '')) END AS v
    FROM (SELECT *, string_split(line, ',') AS f FROM csv_lines)
    WHERE file_name = 'worker_nodes.csv' AND line <> '' AND NOT starts_with(line, 'Timestamp,')
)
