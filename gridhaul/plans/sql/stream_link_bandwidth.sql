-- Traffic and bandwidth per link and hour.
-- uses: complete_transfers
SELECT date_trunc('hour', make_timestamp(ts * 1000000)) AS hour_start, se, site_name, direction,
    count(*) AS transfers, sum(file_size)::BIGINT AS bytes, avg(bps) AS avg_bps, max(bps) AS max_bps
FROM (
    SELECT *, 800 * file_size::DOUBLE / greatest(0.1, round_even(time_ms / 10, 0) - 100) AS bps
    FROM complete_transfers
    WHERE up_down IN (0, 1, 2)
)
GROUP BY ALL
