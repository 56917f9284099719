-- The download and upload phases that cover each ten seconds.
-- uses: job_gantt
SELECT workflow, coalesce(step, 'All') AS step, bin_start, count(*) AS phases
FROM (
    SELECT workflow, step,
        10 * unnest(range(floor(start_s / 10)::BIGINT, ceil(end_s / 10)::BIGINT)) AS bin_start
    FROM job_gantt
    WHERE step IN ('Download', 'Upload')
)
GROUP BY workflow, bin_start, ROLLUP (step)
