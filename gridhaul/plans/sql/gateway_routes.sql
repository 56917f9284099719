-- The routes from each cluster to its site's gateway.
-- uses: build_clusters, transfer_links
SELECT workflow, site_name, cluster, variant,
    cluster AS src, 'AS_' || site_name || '_gw' AS dst,
    cluster || '_router' AS gw_src, 'AS_' || site_name || '_router' AS gw_dst,
    if(variant = 'linked', [cluster || '_link'], []) || [site_name || '_backbone'] AS links
FROM (
    SELECT workflow, site_name, cluster, 'plain' AS variant FROM build_clusters
    UNION
    SELECT workflow, site_name, cluster, 'linked'
    FROM build_clusters SEMI JOIN transfer_links USING (workflow, cluster)
)
WHERE site_name IS NOT NULL
