-- The figures of the most telling file type for each link between a cluster and an SE.
-- uses: corrected_bandwidth
SELECT workflow, cluster, site_name, se, direction,
    CASE direction
        WHEN 'from' THEN concat_ws('-', site_name, se, cluster)
        ELSE concat_ws('-', cluster, site_name, se)
    END AS cluster_link,
    file_type,
    round_even(round(avg(bandwidth) * 2 ** 23) / 2 ** 23, 0) AS avg_bps,
    round_even(round(max(corrected_cluster_link) * 2 ** 23) / 2 ** 23, 0) AS corr_max_bps
FROM corrected_bandwidth
WHERE cluster IS NOT NULL
GROUP BY workflow, cluster, site_name, se, direction, file_type
QUALIFY row_number() OVER (
    PARTITION BY workflow, cluster, site_name, se, direction
    ORDER BY file_type <> 'Release', corr_max_bps DESC, file_type
) = 1
