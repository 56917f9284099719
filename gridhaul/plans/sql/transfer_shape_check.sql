-- The jobs that have other transfers than expected.
-- uses: complete_transfers, distinct_jobs
SELECT workflow, job_id,
    CASE
        WHEN command IS NULL THEN 'no_job'
        WHEN tests + uploads + downloads = 0 THEN 'no_transfers'
        WHEN [tests, uploads, downloads] <> [1, if(command = 'merge.sh', 2, 1), expected_downloads]
            THEN 'wrong_counts'
    END AS problem,
    tests, uploads, downloads, expected_downloads
FROM (
    SELECT workflow, job_id, command, expected_downloads,
        count(*) FILTER (up_down = 0) AS tests,
        count(*) FILTER (up_down = 1) AS uploads,
        count(*) FILTER (up_down = 2) AS downloads
    FROM (FROM complete_transfers WHERE up_down IN (0, 1, 2))
    FULL JOIN (
        SELECT *, CASE
            WHEN command <> 'merge.sh' THEN 3
            ELSE 2 + count(*) FILTER (command <> 'merge.sh') OVER (PARTITION BY workflow)
        END AS expected_downloads
        FROM distinct_jobs
    ) USING (workflow, job_id)
    GROUP BY ALL
)
WHERE problem IS NOT NULL
