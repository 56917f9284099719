-- A direct route for each observed cluster, SE and direction.
-- uses: transfer_links, build_clusters
SELECT workflow, cluster, site_name, se, direction,
    if(direction = 'to', cluster, 'AS_' || se) AS src,
    if(direction = 'to', 'AS_' || se, cluster) AS dst,
    if(direction = 'to', cluster || '_router', se) AS gw_src,
    if(direction = 'to', se, cluster || '_router') AS gw_dst,
    cluster_link AS link,
    CASE direction
        WHEN 'to' THEN concat_ws('-', site_name, se, cluster)
        ELSE concat_ws('-', cluster, site_name, se)
    END AS reverse_link,
    cluster || '_link' AS site_link,
    se || '_link_' || direction AS limiter,
    if(count(*) OVER (PARTITION BY workflow, cluster, site_name, se) = 2, 'NO', 'YES')
        AS symmetrical
FROM (SELECT DISTINCT * EXCLUDE (seq, link) FROM transfer_links)
SEMI JOIN build_clusters USING (workflow, site_name, cluster)
