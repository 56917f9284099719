-- The file type, start, end and bandwidth of each transfer.
-- uses: complete_transfers, distinct_jobs
SELECT workflow, seq, job_id, up_down,
    CASE
        WHEN up_down = 0 THEN 'Upload Test'
        WHEN up_down = 1 THEN if(nth = 1, 'Partial Upload', 'Small Upload')
        WHEN job_type = 'merge' THEN coalesce(['Release', 'Input'][nth], 'Partial download')
        ELSE coalesce(['Wrapper', 'Release', 'Input'][nth], 'Partial download')
    END AS file_type,
    (100 * if(up_down = 1, upload_start, download_start) + coalesce(before_cs, 0))::BIGINT
        AS start_cs,
    start_cs + duration_cs AS end_cs,
    duration_cs,
    800 * file_size::DOUBLE / greatest(0.1, duration_cs - 100)::DOUBLE AS bandwidth
FROM (
    SELECT *,
        round_even(time_ms / 10, 0)::BIGINT AS duration_cs,
        row_number() OVER (PARTITION BY workflow, job_id, up_down ORDER BY seq) AS nth,
        sum(duration_cs) OVER (
            PARTITION BY workflow, job_id, up_down = 1 ORDER BY seq
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS before_cs
    FROM complete_transfers JOIN distinct_jobs USING (workflow, job_id)
    WHERE up_down IN (0, 1, 2) AND download_start IS NOT NULL AND upload_start IS NOT NULL
)
