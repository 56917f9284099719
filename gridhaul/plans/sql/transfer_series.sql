-- The transfers that the report describes, with their series.
-- uses: charted_transfers, distinct_jobs
SELECT workflow, seq,
    CASE
        WHEN up_down = 0 THEN 'test'
        WHEN command IS DISTINCT FROM 'merge.sh'
            THEN if(up_down = 1, 'gate_upload', 'gate_download')
        WHEN up_down = 2 AND row_number() OVER of_kind > 2 THEN 'merge_download'
    END AS series,
    se, file_size, time_ms / 1000 AS seconds
FROM charted_transfers LEFT JOIN distinct_jobs USING (workflow, job_id)
WHERE up_down IN (0, 1, 2)
WINDOW of_kind AS (PARTITION BY workflow, job_id, up_down ORDER BY seq)
