-- A route from the central services to each site and SE.
-- uses: transfer_links
SELECT *, 'Services' AS src, 'AS_' || name AS dst, 'Services_router' AS gw_src,
    if(kind = 'site', dst || '_router', name) AS gw_dst, 'service_link' AS link
FROM (
    SELECT workflow, 'site' AS kind, site_name AS name FROM worker_nodes WHERE site_name IS NOT NULL
    UNION
    SELECT workflow, 'se', se FROM transfer_links
)
