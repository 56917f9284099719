-- One route from each SE to each of its sites.
-- uses: site_routes
SELECT DISTINCT workflow, se, site_name, 'AS_' || se AS src, 'AS_' || site_name AS dst,
    se AS gw_src, 'AS_' || site_name || '_router' AS gw_dst, se || '_link' AS link
FROM site_routes
