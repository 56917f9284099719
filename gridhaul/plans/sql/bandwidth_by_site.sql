-- The backbone capacity of each site with release downloads.
-- uses: corrected_bandwidth
SELECT workflow, site_name, 1e11 AS default_bps,
    greatest(1000, round_even(max(bandwidth) / 0.97, 0)) AS max_bps,
    greatest(1000, round_even(max(corrected_site) / 0.97, 0)) AS corr_max_bps
FROM corrected_bandwidth
WHERE file_type = 'Release'
GROUP BY workflow, site_name
