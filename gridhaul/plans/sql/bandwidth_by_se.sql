-- One average and one maximum bandwidth per SE.
-- uses: transfer_timeline, complete_transfers
SELECT workflow, se, avg(mean) AS avg_bps, max(peak) AS max_bps, 1e10 AS mock_bps
FROM (
    SELECT workflow, se, direction,
        round_even(round(avg(bandwidth) * 2 ** 23) / 2 ** 23, 0) AS mean,
        round_even(round(max(bandwidth) * 2 ** 23) / 2 ** 23, 0) AS peak
    FROM transfer_timeline JOIN complete_transfers USING (workflow, seq)
    GROUP BY ALL
)
GROUP BY workflow, se
