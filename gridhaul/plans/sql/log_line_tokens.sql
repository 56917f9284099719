-- Each log line with its tokens, those of the next line, and the values it may hold.
-- uses: ingest_log_folders
SELECT *,
    lead(tokens) OVER in_log AS next_tokens,
    lead(line, 2) OVER in_log AS two_below,
    nullif(string_split(line, '=')[-1], '') AS assigned,
    try_cast(regexp_extract(tokens[-1], '^-?[0-9]+$') AS BIGINT) AS last_number,
    try_cast(regexp_extract(tokens[-2], '^-?[0-9]+$') AS BIGINT) AS seconds
FROM (SELECT *, regexp_extract_all(line, '[^ \t]+') AS tokens FROM ingest_log_folders)
WINDOW in_log AS (PARTITION BY workflow, file_name ORDER BY line_no)
