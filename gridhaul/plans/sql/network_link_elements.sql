-- The links between and within sites in every variant.
-- uses: bandwidth_by_link, bandwidth_by_cluster_link, bandwidth_by_cluster, bandwidth_by_site
SELECT workflow, family, replace(figure, '_bps', '') AS variant,
    se, site_name, cluster, direction, id,
    if(family = 'backbone', bps, greatest(1000, round_even(bps / 0.97, 0))) AS bandwidth_bps,
    if(family IN ('link', 'cluster_link'), 500, 750) AS latency_us,
    if(figure = 'avg_bps', 'FATPIPE', NULL) AS sharing_policy
FROM (
    SELECT *, 'link' AS family, link AS id FROM bandwidth_by_link
    UNION ALL BY NAME
    SELECT *, 'cluster_link' AS family, cluster_link AS id FROM bandwidth_by_cluster_link
    UNION ALL BY NAME
    SELECT * EXCLUDE (max_bps), 'cluster' AS family, cluster || '_link' AS id
    FROM bandwidth_by_cluster
    UNION ALL BY NAME
    SELECT *, 'backbone' AS family, site_name || '_backbone' AS id FROM bandwidth_by_site
) UNPIVOT (bps FOR figure IN (default_bps, avg_bps, max_bps, corr_max_bps))
