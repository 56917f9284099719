-- The numbered lines of every log.
SELECT workflow, file_name, line_no::INTEGER AS line_no, line
FROM (
    SELECT workflow, file_name, len(lines) AS pieces,
        generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
    FROM (SELECT *, string_split(content, chr(10)) AS lines FROM job_logs)
    WHERE ends_with(file_name, '.sh.out')
)
WHERE line_no < pieces OR line <> ''
