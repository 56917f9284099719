-- The jobs that download or upload at each site in each ten seconds.
-- uses: job_seconds
SELECT site, step, make_timestamp(tens * 10000000) AS window_start, count(*) AS jobs
FROM (
    SELECT site, step, unnest(range(floor(since / 10)::BIGINT, ceil(upto / 10)::BIGINT)) AS tens
    FROM (
        SELECT grid_site AS site, unnest(['Download', 'Upload']) AS step,
            unnest([download_s, upload_s]) AS since, unnest([running_s, end_s]) AS upto
        FROM job_seconds
        WHERE status = 'COMPLETED'
    )
)
GROUP BY ALL
