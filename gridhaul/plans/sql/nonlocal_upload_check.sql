-- The upload SEs that no worker of the workflow declares.
-- uses: complete_transfers, distinct_jobs
SELECT workflow, se,
    count(*) AS uploads, count(DISTINCT job_id) AS jobs, sum(file_size)::BIGINT AS bytes
FROM complete_transfers t JOIN distinct_jobs USING (workflow, job_id)
WHERE up_down = 1
    AND NOT EXISTS (FROM worker_nodes w WHERE w.workflow = t.workflow AND w.close_se = t.se)
GROUP BY workflow, se
