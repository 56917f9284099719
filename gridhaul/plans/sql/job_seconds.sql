-- The job table with its timestamps cut to epoch seconds and its sites in one case.
SELECT *,
    nullif(upper(node_site), 'NULL') AS grid_site,
    floor(epoch(queued_at))::BIGINT AS queued_s,
    floor(epoch(download_at))::BIGINT AS download_s,
    floor(epoch(running_at))::BIGINT AS running_s,
    floor(epoch(upload_at))::BIGINT AS upload_s,
    floor(epoch(end_at))::BIGINT AS end_s
FROM jobs_raw
