-- Each copy request whose outcome, two lines below, gives a size.
-- uses: log_line_tokens, log_machine_facts
SELECT workflow, file_name, line_no,
    concat('inputs/', job_type, '/', replace(string_split(line, '/')[-1], 'owner_', ''))
        AS file_path,
    try_cast(regexp_extract(regexp_extract(two_below, 'Size=([^ \t]*)', 1), '^[0-9]+$') AS BIGINT)
        AS file_size,
    nullif(split_part(CASE
        WHEN contains(two_below, 'DownloadCommand=') THEN regexp_extract_all(
            regexp_extract(two_below, 'Source=(.*?)Destination=', 1), '[^ \t]+'
        )[-1]
        ELSE close_se
    END, ':', 1), '') AS se
FROM log_line_tokens JOIN log_machine_facts USING (workflow, file_name)
WHERE contains(line, '] lcg-cp -v --connect-timeout') AND file_size IS NOT NULL
