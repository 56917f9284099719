-- The weekly median bandwidth of release downloads per link.
-- uses: transfer_timeline, complete_transfers
SELECT *, lag(median_bps) OVER (PARTITION BY se, site_name ORDER BY week) AS previous_bps,
    coalesce(median_bps < previous_bps / 2, false) AS degraded
FROM (
    SELECT se, site_name, date_trunc('week', make_timestamp(ts * 1000000))::DATE AS week,
        count(*) AS transfers, median(bandwidth) AS median_bps
    FROM transfer_timeline JOIN complete_transfers USING (workflow, seq)
    WHERE file_type = 'Release'
    GROUP BY ALL
)
