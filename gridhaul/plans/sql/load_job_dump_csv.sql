-- The typed lines of the job dumps, with their status.
SELECT workflow, line_no,
    coalesce(fault, if(list_count([v[1], v[2], v[3], v[14]]) < 4, 'missing_field', 'ok')) AS status,
    v[1]::BIGINT AS job_id, v[2] AS command, v[3] AS name, v[4] AS site,
    v[5]::BIGINT AS creation_time, v[6]::BIGINT AS queuing_duration,
    v[7]::BIGINT AS download_start, v[8]::BIGINT AS download_duration,
    v[9]::BIGINT AS compute_start, v[10]::BIGINT AS compute_duration,
    v[11]::BIGINT AS upload_start, v[12]::BIGINT AS upload_duration,
    v[13]::BIGINT AS total_duration, v[14] AS log_file
FROM (
    SELECT *,
        CASE
            WHEN len(f) <> 14 THEN 'field_count'
            WHEN list_bool_or(list_transform(
                f[1:1] || f[5:13],
                lambda x: x <> '' AND try_cast(regexp_extract(x, '^-?[0-9]+$') AS BIGINT) IS NULL
            )) THEN 'bad_number'
        END AS fault,
        CASE WHEN fault IS NULL THEN f END AS v
    FROM (
        SELECT *, list_transform(
            string_split(line, ' '), lambda x: CASE WHEN x NOT IN ('', 'null', 'NULL') THEN x END
        ) AS f
        FROM csv_lines
    )
    WHERE file_name = 'db_dump.csv' AND line <> '' AND NOT starts_with(line, 'JobId ')
)
