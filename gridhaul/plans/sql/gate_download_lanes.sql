-- The downloads of gate jobs with their lanes and times.
-- uses: charted_transfers, distinct_jobs
SELECT workflow, seq, job_id, job_seq, split_part(worker, '.', 1) AS worker,
    se || ' _ ' || site_name AS se_site,
    dense_rank() OVER (
        PARTITION BY workflow, se_site ORDER BY download_start, download_duration NULLS LAST, job_id
    ) AS lane,
    file_size,
    (download_start + sum(lasts) OVER in_job - lasts)::BIGINT AS start_s,
    (download_start + sum(lasts) OVER in_job)::BIGINT AS end_s,
    file_size / greatest(0.1, time_ms / 1000 - 1) AS bytes_per_s
FROM (SELECT *, round_even(time_ms / 1000, 0)::BIGINT AS lasts FROM charted_transfers)
JOIN distinct_jobs USING (workflow, job_id)
WHERE up_down = 2 AND job_type = 'gate' AND download_start IS NOT NULL
WINDOW in_job AS (PARTITION BY workflow, job_id ORDER BY seq)
