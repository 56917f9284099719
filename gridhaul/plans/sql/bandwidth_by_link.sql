-- The figures of the most telling file type for each link between a site and an SE.
-- uses: corrected_bandwidth
SELECT workflow, se, site_name, direction,
    if(direction = 'from', se || '-' || site_name, site_name || '-' || se) AS link,
    file_type, count(*) AS transfers,
    round_even(round(avg(bandwidth) * 2 ** 23) / 2 ** 23, 0) AS avg_bps,
    round_even(round(max(bandwidth) * 2 ** 23) / 2 ** 23, 0) AS max_bps,
    round_even(round(max(corrected_link) * 2 ** 23) / 2 ** 23, 0) AS corr_max_bps
FROM corrected_bandwidth
GROUP BY workflow, se, site_name, direction, file_type
QUALIFY row_number() OVER (
    PARTITION BY workflow, se, site_name, direction
    ORDER BY file_type <> 'Release', max_bps DESC, file_type
) = 1
