-- The length, the phase totals and the last gate job of each workflow.
-- uses: distinct_jobs
SELECT workflow, count(*) AS jobs, max(job_end) AS makespan,
    sum(queuing_duration)::BIGINT AS queuing_s, sum(download_duration)::BIGINT AS download_s,
    sum(compute_duration)::BIGINT AS compute_s, sum(upload_duration)::BIGINT AS upload_s,
    median(job_end) FILTER (is_ended_gate) AS median_gate_end,
    first(job_id ORDER BY job_end DESC, job_id) FILTER (is_ended_gate) AS straggler_id,
    first(site ORDER BY job_end DESC, job_id) FILTER (is_ended_gate) AS straggler_site
FROM (
    SELECT *, download_start + total_duration AS job_end,
        contains(command, 'gate') AND job_end IS NOT NULL AS is_ended_gate
    FROM distinct_jobs
)
GROUP BY workflow
