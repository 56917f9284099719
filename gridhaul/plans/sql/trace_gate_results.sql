-- The fetches of each SE and size take its results one after the other.
-- uses: complete_transfers
WITH RECURSIVE moves AS (
    SELECT {workflow: workflow, se: split_part(se, ':', 1), file_size: file_size} AS queue,
        seq, ts, job_id, job_type, up_down,
        row_number() OVER (PARTITION BY workflow, job_id, job_type, up_down ORDER BY seq) AS place
    FROM complete_transfers
), results AS (
    SELECT *, row_number() OVER (PARTITION BY queue ORDER BY ts, seq) AS result_no
    FROM moves WHERE job_type = 'gate' AND up_down = 1
), fetches AS (
    SELECT *, row_number() OVER (PARTITION BY queue ORDER BY ts, seq) AS fetch_no
    FROM moves WHERE job_type = 'merge' AND up_down = 2 AND place > 2
), turns AS (
    SELECT DISTINCT queue, 0::BIGINT AS fetch_no, 0::BIGINT AS taken, NULL::BIGINT AS result_no
    FROM fetches
    UNION ALL
    SELECT t.queue, f.fetch_no, coalesce(r.result_no, taken), r.result_no
    FROM turns t
    JOIN fetches f ON f.queue = t.queue AND f.fetch_no = t.fetch_no + 1
    LEFT JOIN results r ON r.queue = t.queue AND r.result_no = taken + 1 AND r.ts <= f.ts
)
SELECT queue['workflow'] AS workflow, r.seq AS result_seq, f.seq AS fetch_seq, queue['se'] AS se,
    queue['file_size'] AS file_size, r.job_id AS gate_job_id, f.job_id AS merge_job_id,
    CASE
        WHEN f.seq IS NULL THEN 'not_merged' WHEN r.seq IS NULL THEN 'no_producer' ELSE 'merged'
    END AS status
FROM fetches f JOIN turns USING (queue, fetch_no) FULL JOIN results r USING (queue, result_no)
