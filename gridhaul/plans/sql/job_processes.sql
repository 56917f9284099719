-- The replay arguments of each result upload.
-- uses: complete_transfers, distinct_jobs
SELECT workflow, seq, job_id, job_type,
    concat(
        translate(label, '0123456789', ''),
        coalesce(CASE WHEN regexp_full_match(label, '[A-Za-z0-9-]*')
            THEN try_cast(regexp_replace(label, '[^0-9]', '', 'g') AS BIGINT)::VARCHAR
        END, 'NA'),
        substr(source, length(label) + 1)
    ) AS host,
    download_start AS start_time, compute_duration, file_size AS upload_size,
    sources[1] AS wrapper_se,
    if(job_type = 'gate', sources[2], NULL) AS release_se,
    sources[if(job_type = 'gate', 3, 2)] AS input_se
FROM (SELECT *, split_part(source, '.', 1) AS label FROM complete_transfers WHERE up_down = 1)
JOIN (
    SELECT workflow, job_id, job_type, list(source ORDER BY seq) AS sources
    FROM complete_transfers
    WHERE up_down = 2
    GROUP BY ALL
) USING (workflow, job_id, job_type)
JOIN distinct_jobs USING (workflow, job_id)
WHERE job_type = 'gate' OR job_type = 'merge' AND file_size > 12
