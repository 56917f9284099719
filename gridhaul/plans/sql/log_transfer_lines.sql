-- The transfer lines of all logs, complete or not, with the values that they state.
-- uses: ingest_log_folders
SELECT *,
    CASE
        WHEN contains(line, '] UploadCommand=lcg-cr') THEN 'upload'
        WHEN contains(line, 'DownloadCommand=lcg-cp') AND ends_with(line, 'ms') THEN 'download'
        WHEN contains(line, '] UploadCommand=lcg-rep') THEN 'replication'
    END AS kind,
    regexp_extract_all(regexp_extract(line, 'Source=(.*?)Destination=', 1), '[^ \t]+')[-1]
        AS logged_source,
    nullif(regexp_extract(line, 'Destination=([^ \t:]*)', 1), '') AS logged_destination,
    try_cast(regexp_extract(regexp_extract(line, 'Size=([^ \t]*)', 1), '^-?[0-9]+$') AS BIGINT)
        AS file_size,
    try_cast(
        regexp_extract(regexp_extract(line, 'Time=([^ \t]*)', 1), '^(-?[0-9]+)(ms)?$', 1) AS BIGINT
    ) AS time_ms
FROM ingest_log_folders
WHERE kind IS NOT NULL
