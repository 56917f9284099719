-- Step by step, every download is priced anew and the SE that saves most becomes a holder.
-- uses: complete_transfers
WITH RECURSIVE downloads AS (
    FROM complete_transfers WHERE up_down = 2 AND file_size > 0 AND time_ms > 1000
), rates AS (
    SELECT se, site_name, greatest(sum(file_size) // sum(time_ms - 1000), 1)::BIGINT AS rate
    FROM downloads WHERE file_size >= 50000000 GROUP BY se, site_name
), files AS (
    FROM input_catalog WHERE starts_with(file_path, 'inputs/gate/')
    QUALIFY row_number() OVER (PARTITION BY workflow, file_size ORDER BY file_path) = 1
), needs AS (
    SELECT workflow, file_path, seq, site_name, file_size, time_ms
    FROM downloads JOIN files USING (workflow, file_size) WHERE job_type = 'gate'
), offers AS (
    SELECT workflow, seq, se AS offerer, 1000 + file_size // rate AS offer_ms
    FROM needs JOIN rates USING (site_name)
), steps AS (
    SELECT workflow, file_path, 0 AS rank, NULL::TEXT AS se, NULL::BIGINT AS saved_ms,
        NULL::BIGINT AS remaining_ms, coalesce(string_split(locations, ':'), []) AS holders
    FROM files
    UNION ALL
    SELECT workflow, file_path, rank + 1, offerer, sum(cost - offer_ms),
        total - sum(cost - offer_ms), list_append(holders, offerer)
    FROM (
        SELECT *, sum(cost) OVER (PARTITION BY workflow, file_path) AS total
        FROM (
            SELECT workflow, file_path, rank, holders, seq,
                least(time_ms, min(offer_ms) FILTER (list_contains(holders, offerer))) AS cost
            FROM steps JOIN needs USING (workflow, file_path) LEFT JOIN offers USING (workflow, seq)
            GROUP BY workflow, file_path, rank, holders, seq, time_ms
        )
    )
    JOIN offers USING (workflow, seq)
    WHERE offer_ms < cost
    GROUP BY workflow, file_path, rank, holders, total, offerer
    QUALIFY row_number() OVER (
        PARTITION BY workflow, file_path ORDER BY sum(cost - offer_ms) DESC, offerer
    ) = 1
)
SELECT * EXCLUDE (holders) FROM steps WHERE rank > 0
