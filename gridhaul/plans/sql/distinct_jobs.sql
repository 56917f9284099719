-- Each dumped job once, with its position in the workflow.
SELECT *, row_number() OVER (PARTITION BY workflow ORDER BY job_id) AS job_seq
FROM (SELECT DISTINCT * FROM job_dumps)
