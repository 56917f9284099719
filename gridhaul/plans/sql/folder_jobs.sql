-- The first sound line of each job in the result folders.
-- uses: load_job_dump_csv
SELECT * FROM load_job_dump_csv
WHERE status = 'ok'
QUALIFY line_no = min(line_no) OVER (PARTITION BY workflow, job_id)
