-- The archived jobs, and the new ones on the archive's clock.
-- uses: extract_job_dump, job_seconds
SELECT DISTINCT * FROM job_dumps
UNION ALL
SELECT * EXCLUDE (shift) REPLACE (
    creation_time + shift AS creation_time, download_start + shift AS download_start,
    compute_start + shift AS compute_start, upload_start + shift AS upload_start
)
FROM (
    SELECT e.*, coalesce(
        (SELECT min(queued_s) FROM job_seconds WHERE workflow = e.workflow) - (
            SELECT min(t.ts - d.download_start)
            FROM file_transfers t JOIN job_dumps d USING (workflow, job_id)
            WHERE t.workflow = e.workflow
        ), 0) AS shift
    FROM extract_job_dump e ANTI JOIN job_dumps USING (workflow, job_id)
)
