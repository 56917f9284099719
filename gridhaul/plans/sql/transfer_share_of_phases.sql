-- The part of the transfer phases that each site spends moving files.
-- uses: complete_transfers, distinct_jobs
SELECT site, phase, count(*) AS jobs, sum(lasted)::BIGINT AS phase_seconds,
    sum(moving_ms) / 1000 AS transfer_seconds, transfer_seconds / phase_seconds AS share
FROM (
    SELECT workflow, job_id, site, if(up_down = 2, 'download', 'upload') AS phase,
        if(up_down = 2, download_duration, upload_duration) AS lasted, sum(time_ms) AS moving_ms
    FROM complete_transfers JOIN distinct_jobs USING (workflow, job_id)
    WHERE up_down IN (1, 2)
    GROUP BY ALL
)
WHERE lasted > 0
GROUP BY site, phase
