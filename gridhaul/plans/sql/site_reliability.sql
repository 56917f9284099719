-- Job outcomes and the median wait per site and week.
-- uses: job_seconds
SELECT grid_site AS site, date_trunc('week', make_timestamp(queued_s * 1000000))::DATE AS week,
    count(*) AS jobs,
    count(*) FILTER (status = 'COMPLETED') AS completed,
    count(*) FILTER (status IN ('ERROR', 'STALLED')) AS failed,
    failed / nullif(completed + failed, 0) AS failure_rate,
    median(download_s - queued_s) AS median_queuing
FROM job_seconds
WHERE queued_at IS NOT NULL
GROUP BY site, week
