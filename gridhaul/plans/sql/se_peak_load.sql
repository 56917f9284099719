-- The peak of simultaneous transfers and the busy time of each SE and direction.
-- uses: transfer_timeline, complete_transfers, distinct_jobs
SELECT se, direction, count(*) // 2 AS transfers, max(active)::BIGINT AS peak,
    first(instant ORDER BY active DESC, instant) AS peak_at_cs,
    (sum(next_instant - instant) FILTER (active > 0))::BIGINT AS busy_cs
FROM (
    SELECT *, sum(step) OVER in_time AS active, lead(instant) OVER in_time AS next_instant
    FROM (
        SELECT se, direction, unnest([1, -1]) AS step,
            100 * (ts - download_start) + unnest([start_cs, end_cs]) AS instant
        FROM transfer_timeline
        JOIN complete_transfers USING (workflow, seq, job_id)
        JOIN distinct_jobs USING (workflow, job_id)
        WHERE duration_cs > 0
    )
    WINDOW in_time AS (PARTITION BY se, direction ORDER BY instant)
)
GROUP BY se, direction
