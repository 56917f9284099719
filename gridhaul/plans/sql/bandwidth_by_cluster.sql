-- The figures of the most telling file type for each cluster.
-- uses: corrected_bandwidth
SELECT workflow, cluster,
    round_even(round(avg(bandwidth) * 2 ** 23) / 2 ** 23, 0) AS avg_bps,
    round_even(round(max(bandwidth) * 2 ** 23) / 2 ** 23, 0) AS max_bps,
    round_even(round(max(corrected_cluster) * 2 ** 23) / 2 ** 23, 0) AS corr_max_bps
FROM corrected_bandwidth
WHERE cluster IS NOT NULL
GROUP BY workflow, cluster, file_type
QUALIFY row_number() OVER (
    PARTITION BY workflow, cluster ORDER BY file_type <> 'Release', max_bps DESC, file_type
) = 1
